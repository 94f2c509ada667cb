"""Expressions that standardise raw text. They never raise on invalid input, even in ANSI mode.

Spark generates a single Java method to clean a row, and the JVM does not JIT-compile methods over
8,000 bytes. Where expressions are equivalent, this module uses the one that generates less code.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"

# Accented upper-case ISO-8859-1 letters and their unaccented equivalents, matched by position.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full match. Avoids ``$``, which would also accept a trailing LF or U+0085."""
    return text.rlike(rf"\A(?:{pattern})\z")


def compact_date(text: Column) -> Column:
    """Parse a date of exactly eight digits (``yyyyMMdd``), returning null if it is invalid."""
    iso_date = F.overlay(F.overlay(text, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    return F.when(matches(text, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def digits_only(text: Column) -> Column:
    """Remove all characters except 0-9. The result may be an empty string."""
    stripped = F.array_join(F.split(text, "[^0-9]+"), "")
    # Most values are already clean, and a regex check is much cheaper than rewriting them.
    return F.when(text.rlike("[^0-9]"), stripped).otherwise(text)


def to_number(text: Column) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding whitespace. Return null if invalid."""
    return F.when(matches(text, r"\s*[+-]?[0-9]+\s*"), text.try_cast("bigint"))


def normalize_text(text: Column) -> Column:
    """Convert to upper case and trim spaces, preserving accents, tabs and inner spaces."""
    return F.trim(F.upper(text))


def plain_letters(text: Column) -> Column:
    """Strip accents and non-alphanumeric characters from upper-case text to compare spellings."""
    return F.regexp_replace(
        F.translate(text, ACCENTED, UNACCENTED), r"[^\p{L}\p{N}]+", ""
    )


def decode_codes(code: Column, names: Mapping[str, str], default: str) -> Column:
    """Look up a code's name by exact match, returning ``default`` for unknown or null codes."""
    lookup = F.create_map(*(F.lit(text) for entry in names.items() for text in entry))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute the hex SHA-256 hash of the column values in order, skipping nulls.

    Because nulls are skipped, moving a value into an adjacent null column does not change the
    hash. ``quality.keys.find_hash_collisions`` lists such rows.
    """
    values = ", ".join(f"`{name}`" for name in columns)
    return F.expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {values}), 256)")


def row_layout(columns: Sequence[str]) -> Column:
    """Hash the string columns' byte lengths to distinguish rows with the same row hash."""
    lengths = ", ".join(f"coalesce(octet_length(`{name}`), -1)" for name in columns)
    return F.expr(f"xxhash64({lengths})")
