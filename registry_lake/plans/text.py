"""Parse exports that are already extracted into ``(file_path, line_no, line)`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.lines import field_count, is_blank, is_regular
from registry_lake.lake import Lake
from registry_lake.registry import ESTABLISHMENTS
from registry_lake.session import run_concurrently
from registry_lake.sources.delimited import (
    parse_lines,
    merge_multiline_records,
    validate_lines,
)
from registry_lake.spec import TableSpec


def parse_strict(lake: Lake, lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse well-formed lines from files with the expected field count and quarantine bad input.

    Rejected files are written to ``quarantine/<table>_files`` with their field count, and
    malformed lines to ``quarantine/<table>_lines`` with their file path and line number.
    """
    rejected_files, malformed_lines = validate_lines(lines, spec)
    file_quarantine = lake.table("quarantine", f"{spec.name}_files")
    run_concurrently(
        lake.spark,
        lambda: file_quarantine.overwrite(rejected_files),
        lambda: lake.table("quarantine", f"{spec.name}_lines").overwrite(
            malformed_lines
        ),
    )
    valid_lines = lines.filter(is_regular(F.col("line"), spec.separator))
    return parse_lines(
        valid_lines.join(file_quarantine.read(), "file_path", "left_anti"), spec
    )


def parse_lenient(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse every non-blank line as the monthly load does, even if its quoting is malformed.

    A doubled quote is not unescaped, a backslash before a closing quote consumes the next field,
    and an unclosed quote consumes the rest of the line. Use ``n_fields`` to detect bad rows: it is
    null for such lines, and differs from the table's column count for padded or truncated ones.
    """
    line = F.col("line")
    n_fields = field_count(line, spec.separator, len(spec.columns))
    return parse_lines(
        lines.filter(~is_blank(line)).withColumn("n_fields", n_fields), spec
    )


def delimited_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse the extracted establishment files, quarantining invalid files and lines."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return parse_strict(lake, dataset.lines(), ESTABLISHMENTS)


def lenient_quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extracted establishment files, including lines with malformed quoting."""
    return parse_lenient(Dataset(spark, data_dir).lines(), ESTABLISHMENTS)


def split_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records split by a line break inside a quoted field."""
    return merge_multiline_records(Dataset(spark, data_dir).lines())
