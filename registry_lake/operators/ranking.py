"""Global ranking without sorting the whole table in a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    rows: DataFrame, score_col: str, rank_col: str, weight: Column | None = None
) -> DataFrame:
    """Add ``rank_col``: 1 plus the count (or total ``weight``) of rows with a higher ``score_col``.

    Only the histogram of distinct scores is sorted, so the score should be a count or have a
    fixed precision. Counts that sum to N have fewer than sqrt(2N) + 1 distinct values.
    """
    window = Window.orderBy(F.desc(score_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        rows.groupBy(score_col)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("tied"))
        .select(
            score_col,
            (F.coalesce(F.sum("tied").over(window), F.lit(0)) + 1).alias(rank_col),
        )
    )
    return rows.join(ranks, score_col).select(*rows.columns, rank_col)
