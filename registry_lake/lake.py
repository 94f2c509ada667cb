"""Data lake table layout and pipeline run identifiers."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import LAST_SEEN, SNAPSHOT
from registry_lake.functions.dates import MONTH_PATTERN, RUN_DAY, RUN_HOUR
from registry_lake.sources.scratch import create_scratch_folder
from registry_lake.sources.tables import MissingTableError, Table
from registry_lake.spec import TableSpec


@dataclass(frozen=True)
class Run:
    """A pipeline run, identified by the requested month and the timestamp written to its rows.

    Restarting with the same month and time resumes the run. A different time starts a new run.
    """

    month: str
    time: datetime

    @classmethod
    def of_month(cls, month: str | None = None, time: datetime | None = None) -> "Run":
        """Create a run for ``YYYY-MM``. Defaults to the current month and the scheduled time."""
        month = month or f"{datetime.now(UTC):%Y-%m}"
        if not re.fullmatch(MONTH_PATTERN, month):
            raise ValueError(f"expected a month written YYYY-MM, got {month!r}")
        if time is None:
            return cls.of_snapshot(date.fromisoformat(f"{month}-{RUN_DAY:02}"))
        return cls(
            month, time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)
        )

    @classmethod
    def of_snapshot(cls, day: date) -> "Run":
        """Create the scheduled run for a snapshot date."""
        time = datetime(day.year, day.month, day.day, RUN_HOUR, tzinfo=UTC)
        return cls(day.isoformat()[:7], time)

    @property
    def id(self) -> str:
        """The run id recorded on each table version that this run publishes."""
        return f"{self.month}@{self.time.isoformat()}"

    def months_back(self, limit: int) -> list[str]:
        """Return the requested month and the previous ``limit`` months, newest first."""
        index = int(self.month[:4]) * 12 + int(self.month[5:]) - 1
        return [
            f"{(index - n) // 12:04}-{(index - n) % 12 + 1:02}"
            for n in range(limit + 1)
        ]


@dataclass(frozen=True)
class Lake:
    """A data lake with tables stored at ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Open the lake at ``root``, or by default an empty one deleted on application exit."""
        return cls(spark, root or create_scratch_folder(spark, "lake"))

    def table(self, layer: str, name: str) -> Table:
        """Return the table with the given layer and name."""
        return Table(self.spark, f"{self.root.rstrip('/')}/{layer}/{name}")

    def shard_log(self, spec: TableSpec) -> Table:
        """Return the log of shard statuses and row counts for the most recently loaded month."""
        return self.table("shards", spec.name)

    def bronze(self, spec: TableSpec) -> Table:
        """Return the bronze table: the latest raw snapshot, with all columns as strings."""
        return self.table("bronze", spec.name)

    def silver(self, spec: TableSpec) -> Table:
        """Return the silver table: cleaned bronze rows with a row hash."""
        return self.table("silver", spec.name)

    def labels(self, spec: TableSpec) -> Table:
        """Return the labels table: silver rows labelled as new, updated or unchanged."""
        return self.table("labels", spec.name)

    def gold(self, spec: TableSpec) -> Table:
        """Return the gold table: the current row for every key ever loaded."""
        return self.table("gold", spec.name)

    def run_log(self) -> Table:
        """Return the run log: one summary row per completed monthly run and table."""
        return self.table("audit", "runs")

    def read_snapshots(self, spec: TableSpec) -> DataFrame:
        """Read the silver rows of all retained runs, using the run date as the snapshot date.

        Only the latest run for each date is included. The result is the input to the history, audit
        and model functions.
        """
        silver = self.silver(spec)
        versions = [
            v for v in silver.history() if "day" in v.facts and not silver.is_expired(v)
        ]
        if not versions:
            raise MissingTableError(f"no monthly run has written to {silver.path}")
        latest_by_day = {
            version.facts["day"]: version for version in reversed(versions)
        }
        snapshots = (
            silver.read(version).withColumn(SNAPSHOT, F.lit(date.fromisoformat(day)))
            for day, version in latest_by_day.items()
        )
        return reduce(DataFrame.unionByName, snapshots)

    def read_gold(self, spec: TableSpec) -> DataFrame:
        """Read the current gold rows without the internal ``LAST_SEEN`` column."""
        return self.gold(spec).read().drop(LAST_SEEN)
