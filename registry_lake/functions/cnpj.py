"""Helpers for Brazil's company tax id (CNPJ): 8-digit root, 4-digit branch, 2 check digits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulo-11 weights for the first and second check digits.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def format_cnpj(root: Column, branch: Column, check: Column) -> Column:
    """Format a CNPJ as ``12.345.678/0001-95``, without padding. Return null if any part is null."""
    formatted_root = F.concat_ws(
        ".", root.substr(1, 2), root.substr(3, 3), root.substr(6, 3)
    )
    return F.when(
        root.isNotNull(),
        F.concat(formatted_root, F.lit("/"), branch, F.lit("-"), check),
    )


def check_digits(root: Column, branch: Column) -> Column:
    """Compute both check digits from digit-only parts, or null unless their lengths are 8 and 4."""
    number = F.concat_ws("", root, branch)
    digits = [
        F.ascii(number.substr(position, 1)) - ord("0") for position in range(1, 13)
    ]
    first = _modulo_11(digits, FIRST_WEIGHTS)
    second = _modulo_11([*digits, first], SECOND_WEIGHTS)
    # Keep the sums outside the conditional so that Spark can eliminate common subexpressions.
    null_if_invalid = F.when((F.length(root) == 8) & (F.length(branch) == 4), "")
    return F.concat(first.cast("string"), second.cast("string"), null_if_invalid)


def _modulo_11(digits: Sequence[Column], weights: Sequence[int]) -> Column:
    remainder = (
        sum(digit * weight for digit, weight in zip(digits, weights, strict=True)) % 11
    )
    return F.least(11 - remainder, F.lit(10)) % 10
