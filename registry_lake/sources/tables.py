"""Versioned Parquet tables with atomic commits, so a job can overwrite the table it is reading.

Spark writes data files to a new folder under ``_data``. Publishing then adds a numbered manifest
under ``_versions`` that lists the table's folders. Readers use the highest-numbered manifest, so
they always see a complete snapshot and never the partial output of a failed run. Files are
immutable, so rolling back a load only requires writing another manifest.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_lake.operators.changes import require_same_columns
from registry_lake.sources.buckets import read_bucketed, write_bucketed
from registry_lake.sources.filesystem import Folder
from registry_lake.sources.literals import create_empty_df


class MissingTableError(LookupError):
    """No version has been published at the table's path."""


class UnreadableTableError(OSError):
    """The table's folder is not empty but cannot be read as a table."""


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table.

    Attributes:
        number: The version number, starting at 1. Version 0 represents Parquet files that another
            program wrote directly to the table's folder.
        parent: The version that a rollback returns to.
        folders: The data folders, relative to the table's path.
        schema: The table schema in Spark's JSON format.
        partition_by: The partition columns.
        bucket_by: The bucketing columns, if any.
        n_buckets: The number of buckets.
        run_id: The run that wrote this version, used to detect an existing commit on restart.
        facts: Metrics and metadata recorded by that run, always including ``rows_written``.
        starts_over: Whether this is a full rebuild that contains no output from earlier runs.
    """

    number: int
    parent: int | None
    folders: list[str]
    schema: dict[str, Any]
    partition_by: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    n_buckets: int | None = None
    run_id: str | None = None
    facts: dict[str, Any] = field(default_factory=dict)
    starts_over: bool = False


@dataclass(frozen=True)
class ExpirationResult:
    """The expired folders that were ``removed``, and those ``left`` for their owner to delete."""

    removed: list[str]
    left: list[str]


# Data folders created by this application. It never deletes any others.
_own_folders: set[str] = set()


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")

    def current(self) -> Version | None:
        """Return the current version, or None if the folder is missing or nothing is published."""
        if latest_manifest := next(self._versions.names("*.json"), None):
            return self.version(int(latest_manifest.removesuffix(".json")))
        has_visible_content = any(Folder(self.spark, self.path).names("[^_.]*"))
        return self.version(0) if has_visible_content else None

    def version(self, number: int) -> Version:
        """Return the published version with the given number."""
        if number > 0:
            return Version(**json.loads(self._versions.read_text(f"{number:010}.json")))
        if not any(Folder(self.spark, self.path).names("*.parquet")):
            raise UnreadableTableError(
                f"{self.path} is not empty, yet holds no Parquet files"
            )
        unversioned_df = self.spark.read.parquet(self.path, pathGlobFilter="*.parquet")
        return Version(0, None, ["."], unversioned_df.schema.jsonValue())

    def history(self) -> Iterator[Version]:
        """Yield the current version and its ancestors, newest first, excluding rolled-back ones."""
        version = self.current()
        while version:
            yield version
            version = None if version.parent is None else self.version(version.parent)

    def written_by(self, run_id: str | None) -> Version | None:
        """Return the version published by a run, searching back to the latest full rebuild."""
        for version in self.history() if run_id else ():
            if version.run_id == run_id:
                return version
            if version.starts_over:
                break
        return None

    def is_from(self, run_id: str) -> bool:
        """Return whether the current version was published by the given run."""
        current = self.current()
        return current is not None and current.run_id == run_id

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one, as a snapshot unaffected by later writes."""
        version = version or self._require_current()
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        if not version.partition_by:
            return reader.parquet(*self.locations(version))
        df = reader.option("basePath", f"{self.path}/_data").parquet(
            *self.locations(version)
        )
        return df.select(*schema.names)

    def read_partitioned(self, key: Sequence[str], n_partitions: int) -> DataFrame:
        """Read the table hash-partitioned by key, avoiding a shuffle if its bucketing matches."""
        version = self._require_current()
        if (version.bucket_by, version.n_buckets) != (list(key), n_partitions):
            return self.read(version).repartition(n_partitions, *key)
        (location,), schema = self.locations(version), StructType.fromJson(
            version.schema
        )
        return read_bucketed(self.spark, location, schema, key, n_partitions)

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist. A corrupt table still raises."""
        version = self.current()
        return self.read(version) if version else None

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with this schema if it does not exist."""
        df = self.read_if_exists()
        return create_empty_df(self.spark, schema) if df is None else df

    def locations(self, version: Version | None = None) -> list[str]:
        """Return a version's Parquet folder paths, for readers that do not use this library."""
        return [
            f"{self.path}/{folder}"
            for folder in (version or self._require_current()).folders
        ]

    def expire(self, retained_versions: Iterable[Version] = ()) -> ExpirationResult:
        """Expire folders not referenced by the current version or by ``retained_versions``.

        This includes unpublished folders, so no run may be in progress. All are marked as expired
        and are no longer read. Those written by this application are also deleted.
        """
        referenced = {
            name
            for version in (self.current(), *retained_versions)
            if version
            for name in version.folders
        }
        data_folder, marker_folder = (
            Folder(self.spark, f"{self.path}/{name}") for name in ("_data", "_expired")
        )
        unreferenced = {
            name for name in data_folder.names() if f"_data/{name}" not in referenced
        }
        for name in unreferenced.difference(marker_folder.names()):
            marker_folder.create_text(name, "")
        expired_paths = {f"{self.path}/_data/{name}" for name in unreferenced}
        owned_paths = [path for path in sorted(_own_folders) if path in expired_paths]
        for path in owned_paths:
            Folder(self.spark, path).remove()
            _own_folders.discard(path)
        return ExpirationResult(
            owned_paths, sorted(expired_paths.difference(owned_paths))
        )

    def is_expired(self, version: Version) -> bool:
        """Return whether any of a version's folders is marked as expired."""
        markers = Folder(self.spark, f"{self.path}/_expired").names()
        return any(f"_data/{name}" in version.folders for name in markers)

    def stage(
        self,
        df: DataFrame,
        *,
        run_id: str | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        n_buckets: int | None = None,
        append: bool = False,
        measure: Mapping[str, Column] | None = None,
        omit: Sequence[str] = (),
        facts: Mapping[str, Any] | None = None,
    ) -> Version:
        """Write the data files for the next version without publishing it.

        The ``measure`` aggregates are computed during the write and stored with the given
        ``facts``. They may reference the columns in ``omit``, which are not written. Files are
        bucketed only if ``n_buckets`` is given, and an append leaves the table unbucketed.
        """
        if n_buckets and (append or partition_by):
            raise ValueError("a bucketed table is written whole, into a single folder")
        base_version = self.current()
        observation = Observation()
        aggregates = {"rows_written": F.count("*"), **(measure or {})}
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        df = df.drop(*omit)
        existing_folders = []
        if append and base_version:
            require_same_columns(self.read(base_version), df)
            existing_folders = base_version.folders
            partition_by = base_version.partition_by
        folder = f"_data/load={uuid4()}"
        _own_folders.add(f"{self.path}/{folder}")
        if n_buckets:
            write_bucketed(df, f"{self.path}/{folder}", bucket_by, n_buckets)
        else:
            df.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_by))
        return Version(
            number=base_version.number + 1 if base_version else 1,
            parent=base_version.number if base_version else None,
            folders=[*existing_folders, folder],
            schema=df.schema.jsonValue(),
            partition_by=list(partition_by),
            bucket_by=list(bucket_by) if n_buckets else [],
            n_buckets=n_buckets,
            run_id=run_id,
            facts={**(facts or {}), **observation.get},
        )

    def publish(self, version: Version) -> Version:
        """Commit a staged version. Raises ``FileExistsError`` if another writer committed first."""
        self._versions.create_text(
            f"{version.number:010}.json", json.dumps(asdict(version))
        )
        return version

    def overwrite(self, df: DataFrame, **options: Any) -> Version:
        """Replace the table's rows. Accepts the same options as :meth:`stage`."""
        return self.publish(self.stage(df, **options))

    def append(self, df: DataFrame, **options: Any) -> Version:
        """Append rows without rewriting existing data. Accepts the options of :meth:`stage`."""
        return self.publish(self.stage(df, append=True, **options))

    def compact(self, n_files: int) -> Version:
        """Compact the table into ``n_files`` files of roughly equal size per partition.

        The result replaces the current version in the table's history, so a rollback still
        undoes the latest load and a restarted run still finds its commit. A bucketed table
        keeps its bucketing and gets one file per bucket instead.
        """
        current = self._require_current()
        staged = self.stage(
            self.read(current).repartition(
                current.n_buckets or n_files, *current.bucket_by
            ),
            partition_by=current.partition_by,
            bucket_by=current.bucket_by,
            n_buckets=current.n_buckets,
        )
        return self.publish(
            replace(current, number=staged.number, folders=staged.folders)
        )

    def restore(self, version: Version) -> Version:
        """Restore an earlier version as a new, metadata-only commit."""
        current = self._require_current()
        self._require_unexpired(version)
        return self.publish(
            replace(
                version, number=current.number + 1, parent=current.number, run_id=None
            )
        )

    def rollback(self) -> Version:
        """Roll back the latest load (metadata only). Rolling back the first empties the table."""
        current = self._require_current()
        if current.parent is None:
            return self.publish(Version(current.number + 1, None, [], current.schema))
        self._require_unexpired(parent_version := self.version(current.parent))
        return self.publish(replace(parent_version, number=current.number + 1))

    def _require_unexpired(self, version: Version) -> None:
        if self.is_expired(version):
            raise UnreadableTableError(
                f"version {version.number} of {self.path} has expired"
            )

    def _require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise MissingTableError(f"no table at {self.path}")
        return version
