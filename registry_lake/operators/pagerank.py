"""Weighted PageRank by power iteration, with one join and one aggregation per iteration.

Teleportation and dangling nodes contribute the same scalar to every node. The dangling mass is
observed while materialising the previous iteration, which avoids both an extra pass and a hot key.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize, materialize_counted


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``(node, score)`` for each node in the distinct ``(source, target, weight)`` edges.

    Nodes must be non-null. Scores sum to 1. Iteration stops when the L1 change in scores is less
    than ``tolerance``. ``edges`` is read twice.
    """
    nodes, n_nodes = materialize_counted(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))
    transitions = materialize(
        edges.join(nodes, F.col("source") == F.col("node")).select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("chance"),
        )
    )
    scores = nodes.selectExpr(
        "node",
        "outgoing IS NULL AS is_dead_end",
        f"1D / {n_nodes} AS score",
        "0D AS before",
    )
    l1_delta = F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")
    dangling_mass = F.expr("sum(IF(is_dead_end, score, 0D))").alias("stranded")
    while True:
        metrics = Observation()
        scores = materialize(scores.observe(metrics, l1_delta, dangling_mass))
        if metrics.get["moved"] < tolerance:
            return scores.select("node", "score")
        scores = _step(
            transitions,
            scores,
            (1 - damping + damping * metrics.get["stranded"]) / n_nodes,
        )


def _step(
    transitions: DataFrame, scores: DataFrame, teleport_score: float
) -> DataFrame:
    base_scores = scores.select(
        "node", "is_dead_end", F.lit(teleport_score).alias("share"), "score"
    )
    contribs = transitions.join(scores, "node").selectExpr(
        "target AS node", "score * chance AS share"
    )
    return (
        base_scores.unionByName(contribs, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("is_dead_end").alias("is_dead_end"),
            F.sum("share").alias("score"),
            F.max("score").alias("before"),
        )
    )
