"""Select the shards that a run loads, based only on file names and never on contents."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.cleaning import matches
from registry_lake.functions.dates import MONTH_PATTERN, month_index, month_name
from registry_lake.spec import TableSpec

MAX_MONTHS_BACK = 2

_SHARD_NUMBER = "0|[1-9][0-9]{0,17}"
_UNNUMBERED = -1


def classify_files(files_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Add each file's ``month``, ``table_name``, ``is_shard`` and ``shard_number``.

    A file is assigned to a table by longest prefix match on its name. It is a shard if
    its path is exactly ``YYYY-MM/<prefix>.zip`` or ``YYYY-MM/<prefix><n>.zip``.
    """
    path = F.col("file_path")
    file_name = F.substring_index(path, "/", -1)
    specs = sorted(specs, key=lambda spec: -len(spec.file_prefix))
    prefix_pattern = "|".join(re.escape(spec.file_prefix) for spec in specs)
    shard_pattern = rf"\A{MONTH_PATTERN}/(?>{prefix_pattern})({_SHARD_NUMBER})?\.zip\z"
    return files_df.withColumns(
        {
            "month": F.when(matches(path, f"{MONTH_PATTERN}/[^/]*"), path.substr(1, 7)),
            "table_name": F.coalesce(
                *(
                    F.when(file_name.startswith(spec.file_prefix), spec.name)
                    for spec in specs
                )
            ),
            "is_shard": path.rlike(shard_pattern),
            "shard_number": F.regexp_extract(path, shard_pattern, 1).try_cast("bigint"),
        }
    )


def find_shards(files_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the files that are shards, with their month, table and shard number."""
    return classify_files(files_df, specs).filter("is_shard").drop("is_shard")


def summarize_shard_numbering(shards_df: DataFrame) -> DataFrame:
    """Compute ``first_gap`` (the lowest missing number) and ``n_selected`` per month and table.

    The first gap is either 0 or an existing number plus one. Each shard emits both candidates and
    an aggregation finds the lowest missing one, which avoids sorting a month in a single task.
    """
    shard_number = F.coalesce("shard_number", F.lit(_UNNUMBERED))
    candidates_df = shards_df.select(
        "month",
        "table_name",
        shard_number.alias("own"),
        F.explode(F.array(shard_number, shard_number + 1, F.lit(0))).alias("number"),
    )
    first_gap = F.min(F.when(~F.col("present"), F.col("number")))
    return (
        candidates_df.groupBy("month", "table_name", "number")
        .agg(F.bool_or(F.col("own") == F.col("number")).alias("present"))
        .groupBy("month", "table_name")
        .agg(
            first_gap.alias("first_gap"),
            (first_gap + F.count_if(F.col("number") == _UNNUMBERED)).alias(
                "n_selected"
            ),
        )
    )


def is_selected(first_gap: Column | int) -> Column:
    """Return whether to load a shard: true if it is unnumbered or numbered below the first gap."""
    return F.col("shard_number").isNull() | (F.col("shard_number") < first_gap)


def select_shards(shards_df: DataFrame) -> DataFrame:
    """Add a ``selected`` flag to each shard."""
    # Safe to broadcast: one row per table and month, and four-digit years allow under 120,000 months.
    gaps_df = F.broadcast(summarize_shard_numbering(shards_df))
    return shards_df.join(gaps_df, ["month", "table_name"]).select(
        *shards_df.columns, is_selected(F.col("first_gap")).alias("selected")
    )


def resolve_load_months(shards_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Map each month that could be requested to the month that a run would load.

    The chosen month is the latest with a selected shard among the requested month and the two
    before it. Requests range from the earliest available month to the first month whose lookback
    window is past all data. One column per table holds its selected shard count for that choice.
    """
    table_names = [spec.name for spec in specs]
    available_df = (
        summarize_shard_numbering(shards_df)
        .filter("n_selected > 0")
        .select("*", month_index(F.col("month")).alias("index"))
    )
    requests_df = available_df.agg(
        F.sequence(F.min("index"), F.max("index") + MAX_MONTHS_BACK + 1).alias("span")
    ).select(F.explode("span").alias("requested"))
    resolved_df = (
        available_df.withColumn(
            "months_back", F.explode(F.lit(list(range(MAX_MONTHS_BACK + 1))))
        )
        .groupBy(
            (F.col("index") + F.col("months_back")).alias("requested"),
            "months_back",
            "month",
        )
        .agg(
            *(
                F.sum(F.when(F.col("table_name") == table, F.col("n_selected"))).alias(
                    table
                )
                for table in table_names
            )
        )
        .groupBy("requested")
        .agg(F.min(F.struct("months_back", "month", *table_names)).alias("best"))
    )
    best_match = F.col("best")
    return requests_df.join(resolved_df, "requested", "left").select(
        month_name(F.col("requested")).alias("requested_month"),
        best_match["month"].alias("chosen_month"),
        best_match["months_back"].alias("months_back"),
        *(
            F.coalesce(best_match[table], F.lit(0)).alias(table)
            for table in table_names
        ),
    )
