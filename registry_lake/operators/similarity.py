"""Exact similarity join on names within Levenshtein distance 2, without a cross join.

Each name is split into segments. Two edits affect at most two segments, so the remaining prefix,
middle and suffix also occur in the other name, with the middle shifted by at most one position.
Each name gets a signature for every pair of omitted segments, and only names that share a
signature are compared. Larger blocks use more segments, so each signature covers more of the name
and produces fewer false-positive candidates.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize

MAX_DISTANCE = 2

# Maps the minimum row count of a block's smaller side to the number of segments per name.
PIECES_BY_CROWD = {20_000: 10, 2_000: 7, 100: 5, 1: 3}

Cut = tuple[int, int, int, int]


def near_matches(
    left: DataFrame, right: DataFrame, block: Sequence[str], name: str
) -> DataFrame:
    """Return pairs of rows in the same ``block`` whose ``name`` differs by at most two edits.

    Both inputs must have the same columns and no duplicate rows, and each is scanned twice. The
    result has the structs ``left`` and ``right`` and their edit ``distance``. Pass the smaller
    input as ``left``, because it generates several times as many signatures per row.
    """
    block = list(block)
    block_keys = left.select(*block, F.lit(True).alias("is_left")).unionByName(
        right.select(*block, F.lit(False).alias("is_left"))
    )
    block_size = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    n_segments = F.coalesce(
        *(F.when(block_size >= min_size, n) for min_size, n in PIECES_BY_CROWD.items())
    )
    shared_blocks = materialize(
        block_keys.groupBy(*block)
        .agg(n_segments.alias("pieces"))
        .filter("pieces IS NOT NULL")
    )

    def generate_signatures(
        df: DataFrame, side: str, cuts_fn: Callable[[int], Iterable[Cut]]
    ) -> DataFrame:
        return (
            df.join(shared_blocks, block)
            .hint("rebalance")
            .select("*", F.inline(_cut_table(cuts_fn)))
            .select(
                _signature(block, name).alias("signature"),
                F.struct(*df.columns).alias(side),
            )
        )

    # In a filter, the block columns would become join keys. Sorting on the signature alone is
    # several times faster.
    same_block = F.expr(
        " AND ".join(f"`left`.`{col}` = `right`.`{col}`" for col in block)
    )
    distance = F.when(
        same_block, F.levenshtein(f"left.{name}", f"right.{name}", MAX_DISTANCE)
    )
    return (
        generate_signatures(left, "left", _edited_cuts)
        .join(generate_signatures(right, "right", _deletion_cuts), "signature")
        .select("left", "right", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _deletion_cuts(pieces: int) -> Iterable[Cut]:
    """Return every pair of segments to omit, as ``(first, second, shift, growth)``."""
    return [(first, second, 0, 0) for first, second in combinations(range(pieces), 2)]


def _edited_cuts(pieces: int) -> Iterable[Cut]:
    """Return every pair of segments to omit, with each segment's length changed by -1, 0 or 1."""
    return sorted(
        {
            (
                first,
                second,
                first_delta if second > first + 1 else 0,
                first_delta + second_delta,
            )
            for first, second in combinations(range(pieces), 2)
            for first_delta, second_delta in product((-1, 0, 1), repeat=2)
        }
    )


def _cut_table(cuts_fn: Callable[[int], Iterable[Cut]]) -> Column:
    cases = " ".join(
        f"WHEN {n_segments} THEN array({', '.join(f'struct{cut}' for cut in cuts_fn(n_segments))})"
        for n_segments in PIECES_BY_CROWD.values()
    )
    return F.expr(f"CASE pieces {cases} END").cast(
        "array<struct<first: int, second: int, shift: int, growth: int>>"
    )


def _signature(block: Sequence[str], name: str) -> Column:
    first, second = F.col("first"), F.col("second")
    length = F.length(name) - F.col("growth")

    def offset(segment: Column) -> Column:
        return F.floor(segment * length / F.col("pieces")).cast("int")

    middle = F.substring(
        name, offset(first + 1) + F.col("shift") + 1, offset(second) - offset(first + 1)
    )
    prefix = F.left(name, offset(first))
    suffix = F.right(name, length - offset(second + 1))
    return F.xxhash64(*block, length, first, second, prefix, middle, suffix)
