"""Nearest-neighbour lookup for integers, without sorting all values in a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize


def find_nearest_numbers(
    queries: DataFrame, known: DataFrame, range_width: int
) -> DataFrame:
    """Find the nearest ``known`` number for each distinct ``number`` in ``queries``.

    Returns ``(number, nearest)``. Ties go to the lower number; ``nearest`` is null if ``known`` is
    empty. Numbers are sorted within ranges of ``range_width``, and one summary row per range
    propagates neighbours across ranges. With a width near the square root of the numbers' span,
    every window is bounded by that square root.
    """
    points = materialize(
        queries.select("number")
        .unionByName(
            known.selectExpr("number", "number AS known"), allowMissingColumns=True
        )
        .filter("number IS NOT NULL")
        .groupBy("number")
        .agg(
            F.max("known").alias("known"),
            F.bool_or(F.col("known").isNull()).alias("is_asked"),
        )
        .withColumn("range", F.expr(f"number div {range_width}"))
    )

    def aggregate_preceding(aggregate: Column, order_by: Column) -> Column:
        return aggregate.over(
            Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
        )

    range_neighbours = (
        points.groupBy("range")
        .agg(F.min("known").alias("lowest"), F.max("known").alias("highest"))
        .select(
            "range",
            aggregate_preceding(F.max("highest"), F.asc("range")).alias("before"),
            aggregate_preceding(F.min("lowest"), F.desc("range")).alias("after"),
        )
    )
    number = F.col("number")
    range_window = Window.partitionBy("range")
    below = F.coalesce(F.max("known").over(range_window.orderBy(number)), "before")
    above = F.coalesce(
        F.min("known").over(range_window.orderBy(number.desc())), "after"
    )
    return (
        points.join(range_neighbours, "range")
        .select("number", "is_asked", below.alias("below"), above.alias("above"))
        .filter("is_asked")
        .selectExpr(
            "number",
            "IF(below IS NULL OR above - number < number - below, above, below) AS nearest",
        )
    )
