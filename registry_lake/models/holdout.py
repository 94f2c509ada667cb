"""Train/holdout split by company, and reporting of model evaluation metrics."""

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.lake import Lake
from registry_lake.registry import COMPANY
from registry_lake.sources.literals import create_literal_df

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: 30% of companies, with all their establishments."""
    return F.substring(COMPANY, -1, 1).isin("0", "1", "2")


def report_quality(
    lake: Lake, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and write them to ``models/<model_name>_quality``."""
    log.info("%s on held-out rows: %s", model_name, metrics)
    rows = create_literal_df(lake.spark, metrics.items(), "figure string, value double")
    lake.table("models", f"{model_name}_quality").overwrite(rows.coalesce(1))
