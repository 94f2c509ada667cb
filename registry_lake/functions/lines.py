r"""Patterns and expressions for validating lines of delimited text.

A line is *blank* if it has no character above U+0020. A non-blank line is *regular* if each field
either contains no quotes or is fully enclosed in double quotes, with embedded quotes escaped as
``\"``. The patterns use possessive quantifiers, so they run in linear time and constant stack
space for any line length. They behave identically in Java and Python.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.cleaning import matches


def field_pattern(separator: str) -> str:
    """Build a regex that matches one quoted or unquoted field."""
    return rf'(?:"(?:[^"\\]++|\\[\s\S])*+"|[^"{re.escape(separator)}]*+)'


def line_pattern(separator: str, num_fields: int | None = None) -> str:
    """Build a regex that matches a regular line with ``num_fields`` fields (any number if None)."""
    field = field_pattern(separator)
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}+"
    return f"{field}(?:{re.escape(separator)}{field}){quantifier}"


def is_blank(line: Column) -> Column:
    """Check whether the line contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def is_regular(line: Column, separator: str) -> Column:
    """Check whether the line is non-blank and its quoting is well formed."""
    return ~is_blank(line) & matches(line, line_pattern(separator))


def field_count(line: Column, separator: str, expected_count: int) -> Column:
    """Count the fields in a line, returning null if it is blank or malformed.

    Nearly every line has ``expected_count`` fields, which one match confirms without splitting.
    """
    actual_count = F.regexp_count(
        F.concat(F.lit(separator), line),
        F.lit(re.escape(separator) + field_pattern(separator)),
    )
    return (
        F.when(is_blank(line), None)
        .when(matches(line, line_pattern(separator, expected_count)), expected_count)
        .when(matches(line, line_pattern(separator)), actual_count)
    )
