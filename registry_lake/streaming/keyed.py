"""A merge-on-read table that exposes one row per key and is updated by appending batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from registry_lake.sources.tables import Table

MAX_FOLDERS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends each batch and deduplicates by key on read using ``resolve``.

    ``resolve`` must be commutative and associative. When the folder count exceeds ``MAX_FOLDERS``,
    the newest folders are compacted into one, starting at the oldest folder that has no more rows
    than all later ones combined (or the last two if there is none). Each row is therefore
    rewritten only a logarithmic number of times as the table grows.
    """

    table: Table
    resolve: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self.table.current()
        df = self.table.read(version)
        return self.resolve(df) if len(version.folders) > 1 else df

    def add(self, batch_df: DataFrame, run_id: str) -> None:
        """Commit a batch with one row per key, unless this run has already committed it."""
        current = self.table.current()
        if current and current.run_id == run_id:
            return
        staged = self.table.stage(batch_df, run_id=run_id, append=True)
        rows_by_folder = current.facts.get("folder_rows", {}) if current else {}
        folders = staged.folders
        sizes = [
            *(rows_by_folder.get(name, 0) for name in folders[:-1]),
            staged.facts["rows_written"],
        ]
        if len(folders) > MAX_FOLDERS:
            start = next(
                (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
                -2,
            )
            recent_df = self.table.read(replace(staged, folders=folders[start:]))
            compacted = self.table.stage(self.resolve(recent_df))
            folders = folders[:start] + compacted.folders
            sizes = [*sizes[:start], compacted.facts["rows_written"]]
        metadata = staged.facts | {
            "folder_rows": dict(zip(folders, sizes, strict=True))
        }
        self.table.publish(replace(staged, folders=folders, facts=metadata))
