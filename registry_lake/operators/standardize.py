"""Rule-based cleaning of raw text into typed, hashed rows, without shuffling or dropping rows."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from registry_lake.columns import HASH, IMPORTED_AT, UPDATED_AT
from registry_lake.functions.cleaning import compact_date, normalize_text, row_hash
from registry_lake.spec import Rule, TableSpec

Cleaner = Callable[[Column], Column]

DATE_PREFIX = "data"


def by_name(names: Collection[str], cleaner: Cleaner) -> Rule:
    """Create a rule for the named columns, ignoring any that are not in the schema."""
    return _rule(lambda field: field.name in names, cleaner)


def by_prefix(prefix: str, cleaner: Cleaner) -> Rule:
    """Create a rule for every column whose name starts with ``prefix``."""
    return _rule(lambda field: field.name.startswith(prefix), cleaner)


def by_type(data_type: DataType, cleaner: Cleaner) -> Rule:
    """Create a rule for every column that has ``data_type`` after the earlier rules have run."""
    return _rule(lambda field: field.dataType == data_type, cleaner)


def derive(name: str, build_expr: Callable[..., Column], *input_cols: str) -> Rule:
    """Create a rule that adds a column derived from ``input_cols``."""
    return lambda schema: {name: build_expr(*map(F.col, input_cols))}


def _rule(applies_to: Callable[[StructField], bool], cleaner: Cleaner) -> Rule:
    return lambda schema: {
        field.name: cleaner(F.col(field.name)) for field in schema if applies_to(field)
    }


PARSE_DATES = by_prefix(DATE_PREFIX, compact_date)
NORMALIZE_TEXT = by_type(StringType(), normalize_text)


def apply_rules(
    df: DataFrame, rules: Iterable[Rule], carry: Collection[str] = ()
) -> DataFrame:
    """Apply the rules sequentially, passing the ``carry`` columns through unchanged."""
    for rule in rules:
        columns = tuple(field for field in df.schema if field.name not in carry)
        if replacements := _cached_expressions(
            df.sparkSession.sparkContext, rule, columns
        ):
            df = df.withColumns(replacements)
    return df


@lru_cache(maxsize=256)
def _cached_expressions(
    context: SparkContext, rule: Rule, columns: tuple[StructField, ...]
) -> dict[str, Column]:
    """Build a rule's expressions once per context, as wide tables need thousands of JVM calls."""
    return rule(StructType(list(columns)))


def standardize(
    raw: DataFrame, spec: TableSpec, run_time: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean raw rows and add the audit columns and the row hash.

    Dates are parsed first, then the table's own rules run, then all text is normalized. Codes
    are therefore decoded from their raw values, and case or padding never changes the hash.
    The ``carry`` columns pass through unchanged and are excluded from the hash.
    """
    decoded = apply_rules(
        raw.select(*spec.columns, *carry), [PARSE_DATES, *spec.rules], carry
    )
    cleaned = apply_rules(decoded, [NORMALIZE_TEXT], [*carry, *spec.normalized])
    data_cols = [name for name in cleaned.columns if name not in carry]
    return cleaned.select(
        *data_cols,
        run_time.alias(IMPORTED_AT),
        F.lit(None).cast("timestamp").alias(UPDATED_AT),
        row_hash(data_cols).alias(HASH),
        *carry,
    )
