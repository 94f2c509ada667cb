"""Centrality of municipalities in the corporate control network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.operators.pagerank import page_rank
from registry_lake.registry import MUNICIPALITY
from registry_lake.reports.companies import attach_head_offices
from registry_lake.sources.scratch import materialize


def rank_control(gold: DataFrame) -> DataFrame:
    """Run PageRank on edges from each active branch's municipality to that of its head office."""
    edges = materialize(
        attach_head_offices(gold)
        .selectExpr("city AS source", "head.city AS target")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    branch_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("branches_controlled")
    )
    return (
        page_rank(edges)
        .join(branch_counts, "node", "left")
        .fillna(0, "branches_controlled")
        .withColumnRenamed("node", MUNICIPALITY)
    )


def city_control_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by the branches their head offices control in other municipalities."""
    return rank_control(Dataset(spark, data_dir).gold())
