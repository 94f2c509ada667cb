"""Point-in-time validation of dated documents against the registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.columns import HASH, SNAPSHOT
from registry_lake.registry import ACTIVE, CNPJ, STATUS
from registry_lake.sources.scratch import materialize


def check_issuers(
    invoices: DataFrame,
    silver: DataFrame,
    snapshots: Sequence[date],
    issuer_col: str = CNPJ,
    date_col: str = "invoice_date",
) -> DataFrame:
    """Join each invoice to its issuer's latest record as of the invoice date and add a ``verdict``.

    The verdict is ``unknown`` if no such record exists, ``delisted`` if ``snapshots`` contains a
    newer snapshot on or before the invoice date, and otherwise ``active`` or ``not_active``.

    Each issuer's records are deduplicated per snapshot and materialized as a single row. This turns
    the as-of join into an equi-join that cannot duplicate invoices and lets Spark split the skewed
    partition of a high-volume issuer.
    """
    issuer_history = materialize(
        silver.filter(F.col(CNPJ).isNotNull())
        .groupBy(F.col(CNPJ).alias("_issuer"), SNAPSHOT)
        .agg(F.max(F.struct(SNAPSHOT, HASH, STATUS)).alias("record"))
        .groupBy("_issuer")
        .agg(F.collect_list("record").alias("_records"))
    )
    record = F.array_max(F.filter("_records", lambda x: x[SNAPSHOT] <= F.col(date_col)))
    published = F.filter(
        F.lit(list(snapshots)).cast("array<date>"), lambda x: x <= F.col(date_col)
    )
    verdict = (
        F.when(record.isNull(), "unknown")
        .when(F.array_max(published) > record[SNAPSHOT], "delisted")
        .when(record[STATUS] == ACTIVE, "active")
        .otherwise("not_active")
    )
    record_cols = {
        "record_snapshot": record[SNAPSHOT],
        STATUS: record[STATUS],
        HASH: record[HASH],
    }
    return (
        invoices.join(issuer_history, F.col(issuer_col) == F.col("_issuer"), "left")
        .withColumns({**record_cols, "verdict": verdict})
        .drop(*issuer_history.columns)
    )
