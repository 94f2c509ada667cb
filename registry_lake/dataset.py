"""Read registry source tables from Parquet and derive the silver and gold layers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.functions.dates import scheduled_time
from registry_lake.lake import Run
from registry_lake.operators.standardize import standardize
from registry_lake.operators.timeline import rebuild_current_state
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY
from registry_lake.session import default_settings
from registry_lake.sources.filesystem import Folder, escape_glob
from registry_lake.sources.landing import LandingFolder
from registry_lake.sources.shards import MAX_MONTHS_BACK
from registry_lake.spec import TableSpec

SCHEMAS = {
    "establishments": (
        f"{ESTABLISHMENTS.raw_schema}, {SNAPSHOT} date, source_file string, received_at timestamp"
    ),
    "municipalities": f"{MUNICIPALITIES.raw_schema}, {SNAPSHOT} date",
    "landing_files": "file_path string, landed_at timestamp, content binary",
    "shard_lines": "file_path string, line_no bigint, line_bytes binary",
}

# Maximum input size per micro-batch, which also limits reprocessing after a crash.
BATCH_BYTES = 64 << 30


def clean_snapshots(
    raw_df: DataFrame, spec: TableSpec = ESTABLISHMENTS, carry: Sequence[str] = ()
) -> DataFrame:
    """Standardise raw rows, timestamping each with its snapshot's scheduled run time."""
    return standardize(
        raw_df, spec, scheduled_time(F.col(SNAPSHOT)), [SNAPSHOT, *carry]
    )


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``SCHEMAS``, each a file or directory named ``<name>.parquet``.

    ``establishments`` and ``municipalities`` contain raw rows from multiple monthly snapshots,
    ``landing_files`` contains downloaded archives and ``shard_lines`` contains extracted lines of
    text. A ``landing`` subdirectory of archive files can be used instead of ``landing_files``.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(
        self, name: str = ESTABLISHMENTS.name, **options: str | int
    ) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        ``options`` are passed to Spark's file source. Micro-batches are capped at ``BATCH_BYTES``
        unless the options set their own limit.
        """
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{escape_glob(self.folder)}/{name}[.]parquet")

    def snapshots(self, spec: TableSpec = ESTABLISHMENTS) -> list[date]:
        """Collect the snapshot dates, oldest first (one per month, regardless of row count)."""
        return sorted(
            row[0] for row in self.read(spec.name).select(SNAPSHOT).distinct().collect()
        )

    @contextmanager
    def by_snapshot(self, spec: TableSpec = ESTABLISHMENTS) -> Iterator[list[date]]:
        """Yield :meth:`snapshots` with Spark configured to read one snapshot at a time.

        Spark sizes input splits to spread the whole table across all cores. A snapshot's rows are
        stored together and would use only some of the cores, so this context uses smaller splits.
        """
        snapshot_dates = self.snapshots(spec)
        parallelism = self.spark.sparkContext.defaultParallelism
        split_settings = {
            "spark.sql.files.minPartitionNum": parallelism
            * max(len(snapshot_dates), 1),
            "spark.sql.files.openCostInBytes": "1m",
        }
        with default_settings(self.spark, split_settings):
            yield snapshot_dates

    def latest_snapshot(self, spec: TableSpec = ESTABLISHMENTS) -> date | None:
        """Return the latest snapshot date, or None if the table is empty."""
        return max(self.snapshots(spec), default=None)

    def silver(self, spec: TableSpec = ESTABLISHMENTS) -> DataFrame:
        """Return the cleaned rows of all snapshots."""
        return clean_snapshots(self.read(spec.name), spec)

    def gold(self, spec: TableSpec = ESTABLISHMENTS) -> DataFrame:
        """Compute the current-state table from all snapshots without persisting it."""
        return rebuild_current_state(self.silver(spec), spec.key)

    def landing(self, prefixes: Sequence[str] = ("",)) -> LandingFolder:
        """Return the ``landing`` subdirectory, or a temporary one built from ``landing_files``.

        The temporary directory is used only if ``landing`` does not exist. It lists every download,
        but includes content only for paths that start with one of ``prefixes``.
        """
        if any(Folder(self.spark, self.folder).names("landing")):
            return LandingFolder(self.spark, f"{self.folder}/landing")
        downloads = self.read("landing_files")
        matches_prefix = reduce(
            or_, map(F.col("file_path").startswith, prefixes), F.lit(False)
        )
        placeholders = downloads.filter(~matches_prefix).withColumn(
            "content", F.lit(None).cast("binary")
        )
        return LandingFolder.of(
            downloads.filter(matches_prefix).unionByName(placeholders)
        )

    def landing_for(
        self,
        months: Sequence[str],
        specs: Sequence[TableSpec] = REGISTRY,
        months_back: int = MAX_MONTHS_BACK,
    ) -> LandingFolder:
        """Return :meth:`landing` for the given tables and months, including the lookback window."""
        candidate_months = {
            candidate
            for month in months
            for candidate in Run.of_month(month).months_back(months_back)
        }
        return self.landing(
            [
                f"{month}/{spec.file_prefix}"
                for month in sorted(candidate_months)
                for spec in specs
            ]
        )

    def lines(self) -> DataFrame:
        """Return the extracted establishment files as ``(file_path, line_no, line)`` rows."""
        line = F.decode("line_bytes", ESTABLISHMENTS.encoding)
        return self.read("shard_lines").select(
            "file_path", "line_no", line.alias("line")
        )
