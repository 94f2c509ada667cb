"""Specification for a table that is published as periodic full snapshots."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StructType

Rule = Callable[[StructType], dict[str, Column]]
"""A cleaning rule that takes a table's schema and returns the columns to replace or add."""


@dataclass(frozen=True)
class TableSpec:
    """Configuration for loading an export from source archives into a current-state table.

    Attributes:
        name: Table name, used as its directory name in each layer of the lake.
        file_prefix: Archive name prefix, as in ``<file_prefix><n>.zip`` or ``<file_prefix>.zip``.
        columns: Column names in file order; the files have no header.
        key: Key columns that identify a row after cleaning.
        rules: Table-specific cleaning rules, applied in order. The row hash is computed from
            their output, so changing them marks the affected rows as updated in the next run.
        normalized: String columns that the rules already uppercase and trim, so normalisation
            can skip them.
        separator: Single-character field delimiter.
        encoding: Character encoding of the files.
        csv_options: Additional options for Spark's CSV parser.
        gold_buckets: Number of buckets for the gold table, bucketed by key so that an upsert
            shuffles only the snapshot. Aim for a few hundred megabytes per bucket. None keeps
            the existing layout.
    """

    name: str
    file_prefix: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    normalized: tuple[str, ...] = ()
    separator: str = ";"
    encoding: str = "ISO-8859-1"
    csv_options: Mapping[str, str] = field(default_factory=dict, hash=False)
    gold_buckets: int | None = None

    def __post_init__(self) -> None:
        if not all(name.isascii() and name.isidentifier() for name in self.columns):
            raise ValueError(
                f"{self.name}: column names take only letters, digits and '_'"
            )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(f"{self.name}: a column name is repeated")
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(f"{self.name}: the key must be one or more of the columns")
        if len(self.separator) != 1:
            raise ValueError(f"{self.name}: the separator must be one character")

    @property
    def raw_schema(self) -> str:
        """The bronze schema as DDL. All columns are strings to preserve leading zeros in codes."""
        return ", ".join(f"`{name}` string" for name in self.columns)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(name for name in self.columns if name not in self.key)
