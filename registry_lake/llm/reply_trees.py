"""Select conversations from reply trees.

A message is described by ``(tree_id, message_id, parent_id, score)``, and a branch is a
root-to-leaf path. Path scores are summed by pointer jumping: each self-join doubles the distance
covered, so a tree of depth d takes log2(d) joins. The same ancestor pointers are then used to
reconstruct the paths of the best leaves. Full paths are never stored in a row, and the joins
shuffle only ids and scores. Message contents are joined in after the branches are selected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from registry_lake.llm.frames import MAX_HOT_KEYS
from registry_lake.sources.scratch import materialize

MESSAGE_KEY = ["tree_id", "message_id"]

# Trees with at most this many messages are never treated as hot keys, even in a small dataset.
SMALL_TREE_THRESHOLD = 10_000

_LAST_TURN = 2**63 - 1


def turns_to_messages(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert ``(conv_id, turn, role, text)`` rows into parent links and message contents.

    Each turn's parent is the previous turn, and a null turn sorts last. All rows of a turn,
    including duplicates, become contents of its message. Rows with a null ``conv_id`` are dropped.
    """
    contents = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("tree_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("message_id"),
        "role",
        "text",
    )
    previous_id = F.lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    ids = contents.select(MESSAGE_KEY).distinct()
    return ids.withColumns({"parent_id": previous_id, "score": F.lit(0.0)}), contents


def message_score() -> Column:
    """Cast ``score`` to double, replacing null and NaN with zero."""
    return F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0))


def select_best_branches(links: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on each tree's top branches, ranked by mean message score.

    The result has one row per branch and message: ``tree_id``, ``branch_rank`` (1-based),
    ``branch_score``, ``depth`` (1 at the root) and ``message_id``. Ties go to the longer branch,
    then to the smaller leaf id. Other input columns are ignored.

    A null or NaN score counts as zero. A message with a null or missing parent is a root. Messages
    are excluded if their tree id or message id is null, or if a cycle prevents them from reaching a
    root. Duplicate keys are resolved by keeping the row with the highest score, then parent id.
    """
    links = materialize(
        links.dropna(subset=MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(F.max(F.struct(message_score().alias("score"), "parent_id")).alias("link"))
        .select(*MESSAGE_KEY, "link.*")
    )
    levels = _sum_paths(links)
    resolved = reduce(DataFrame.unionByName, levels).filter("ancestor IS NULL")
    parents = links.select("tree_id", F.col("parent_id").alias("message_id")).distinct()

    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("depth"), "message_id"
    )
    branch_messages = (
        resolved.join(parents, MESSAGE_KEY, "left_anti")
        .select(
            *MESSAGE_KEY,
            "depth",
            (F.col("total") / F.col("depth")).alias("branch_score"),
        )
        .withColumn("branch_rank", F.row_number().over(rank_window))
        .filter(F.col("branch_rank") <= n_branches)
    )
    # Apply the longest jumps first so paths only reach their full row count in the last step.
    for level in reversed(range(len(levels) - 1)):
        branch_messages = _add_ancestors(branch_messages, levels[level], 2**level)
    return branch_messages.select(
        "tree_id", "branch_rank", "branch_score", "depth", "message_id"
    )


def join_branch_contents(
    contents: DataFrame,
    branches: DataFrame,
    small_tree_threshold: int = SMALL_TREE_THRESHOLD,
) -> DataFrame:
    """Return each row of ``contents`` once per branch containing its message, partitioned by tree.

    Adds ``branch_rank``, ``branch_score`` and ``depth`` from :func:`select_best_branches`. A single
    shuffle by tree serves both this lookup and all downstream work on branches. To limit skew, hot
    trees (at most ``MAX_HOT_KEYS``) are first filtered to their selected messages with a semi-join
    on the message key.
    """
    branches = materialize(branches)
    tree_sizes = contents.groupBy("tree_id").count()
    is_hot = F.col("count") > max(contents.count() / MAX_HOT_KEYS, small_tree_threshold)
    hot_trees = F.broadcast(materialize(tree_sizes.filter(is_hot).select("tree_id")))
    hot_contents = contents.join(hot_trees, "tree_id", "left_semi").join(
        branches, MESSAGE_KEY, "left_semi"
    )
    candidates = (
        contents.dropna(subset=MESSAGE_KEY)
        .join(hot_trees, "tree_id", "left_anti")
        .unionByName(hot_contents)
    )

    # Joining on the message key would lose the partitioning by tree; a union and window keep it.
    content = F.struct(*contents.drop(*MESSAGE_KEY).columns).alias("content")
    branch_position = F.struct("branch_rank", "branch_score", "depth").alias("place")
    return (
        candidates.select(*MESSAGE_KEY, content)
        .unionByName(
            branches.select(*MESSAGE_KEY, branch_position), allowMissingColumns=True
        )
        .repartition("tree_id")
        .withColumn(
            "places", F.collect_list("place").over(Window.partitionBy(*MESSAGE_KEY))
        )
        .filter("content IS NOT NULL")
        .select(*MESSAGE_KEY, F.inline("places"), "content.*")
    )


def _sum_paths(links: DataFrame) -> list[DataFrame]:
    """Sum scores towards the root by pointer jumping, returning one DataFrame per level.

    Level k holds the ``depth`` and ``total`` score of up to 2**k messages, from each message
    upwards. ``ancestor`` is the next message on that path, or null once the root is included.
    Messages that have reached their root are omitted from later levels.
    """
    levels = [
        links.selectExpr(
            *MESSAGE_KEY, "parent_id AS ancestor", "1 AS depth", "score AS total"
        )
    ]
    n_unresolved = None
    while True:
        current = levels[-1]
        resolved = [level.filter("ancestor IS NULL") for level in levels[:-1]]
        ancestors = reduce(DataFrame.unionByName, resolved, current).toDF(
            "tree_id", "ancestor", "next_ancestor", "depth_above", "total_above"
        )
        next_level = current.filter("ancestor IS NOT NULL").join(
            ancestors, ["tree_id", "ancestor"], "left"
        )
        next_level = next_level.select(
            *MESSAGE_KEY,
            F.col("next_ancestor").alias("ancestor"),
            (F.col("depth") + F.zeroifnull("depth_above")).alias("depth"),
            (F.col("total") + F.zeroifnull("total_above")).alias("total"),
        )
        observation = Observation()
        levels.append(
            materialize(
                next_level.observe(observation, F.count("ancestor").alias("n_open"))
            )
        )
        # Depths are contiguous, so if no message reached a root at this level, only cycles remain.
        if observation.get["n_open"] in (0, n_unresolved):
            return levels
        n_unresolved = observation.get["n_open"]


def _add_ancestors(
    branch_messages: DataFrame, level: DataFrame, distance: int
) -> DataFrame:
    """Add a row for the ancestor ``distance`` steps above each branch message, if there is one."""
    message = F.struct("message_id", "depth")
    ancestor = F.struct(
        F.col("ancestor").alias("message_id"),
        (F.col("depth") - distance).alias("depth"),
    )
    return (
        branch_messages.join(
            level.select(*MESSAGE_KEY, "ancestor"), MESSAGE_KEY, "left"
        )
        .select(
            "tree_id",
            "branch_rank",
            "branch_score",
            F.inline(F.array(message, ancestor)),
        )
        .filter("depth > 0")
    )
