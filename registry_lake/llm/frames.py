"""DataFrame helpers that the operators share. All of them use built-in functions only."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most keys that count as hot in a join, and so the most rows that the join broadcasts.
MAX_HOT_KEYS = 20_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def pack_row() -> Column:
    """All input columns as the struct ``row``, where no working column can clash with them."""
    return F.struct("*").alias("row")


def unpack_rows(packed: DataFrame, results: Sequence[Column | str]) -> DataFrame:
    """Undo :func:`whole_row` and add ``results``, which replace input columns of their names."""
    added = {name.lower() for name in packed.select(*results).columns}
    kept = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    ]
    return packed.select(*[F.col("row")[name].alias(name) for name in kept], *results)


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct, which is computed once, as columns."""
    return unpack_rows(rows.select(pack_row(), struct.alias("result")), ["result.*"])


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """An inner join that stays even however many of ``rows`` share a key.

    ``lookup`` has one row per key, with the number of ``rows`` that have it as ``n_rows``. At most
    ``hot_keys`` keys can each hold ``1 / hot_keys`` of the rows, so those are broadcast and their
    rows stay where they are. Only the other keys are shuffled. Both sides are read several times.
    """
    total = lookup.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = F.col("n_rows") > max(total / hot_keys, 1)
    hot = lookup.filter(is_hot).drop("n_rows")
    cold = lookup.filter(~is_hot).drop("n_rows")
    other_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(other_rows.join(cold, key))
