"""Parse headerless delimited text using the column order declared in a :class:`TableSpec`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.lines import field_count, is_blank, is_regular
from registry_lake.sources.scratch import materialize
from registry_lake.spec import TableSpec

# Running counts within a file are computed per chunk of this many lines, then combined.
CHUNK_LINES = 1 << 16


def read_delimited(
    spark: SparkSession, paths: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Read already extracted text files with the same parsing rules as :func:`parse_lines`."""
    reader = spark.read.schema(spec.raw_schema).options(**_csv_options(spec))
    return reader.csv(list(paths), encoding=spec.encoding)


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, producing exactly one row per line.

    Fields remain untrimmed strings. Empty and missing fields are null and extra ones are dropped.
    Malformed quoting is handled permissively by Spark's CSV parser.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    fields = F.from_csv("line", spec.raw_schema, _csv_options(spec))
    return lines_df.select(*passthrough_columns, fields.alias("_fields")).select(
        *passthrough_columns, "_fields.*"
    )


def validate_lines(lines_df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Find files with the wrong field count and malformed lines in a single pass.

    Returns ``(file_path, width)`` for each file whose first well-formed line is missing or does not
    match the schema, and ``(file_path, line_no, line)`` for each line with malformed quoting.
    """
    line = F.col("line")
    is_well_formed = F.col("regular")
    malformed_line_no = F.when(~is_well_formed & ~is_blank(line), F.col("line_no"))
    # Each malformed line is its own group; map-side aggregation reduces the rest to one per file.
    candidates_df = materialize(
        lines_df.withColumn("regular", is_regular(line, spec.separator))
        .groupBy("file_path", malformed_line_no.alias("irregular_no"))
        .agg(F.min_by(line, F.struct(~is_well_formed, "line_no")).alias("line"))
    )
    expected_width = len(spec.columns)
    rejected_df = (
        candidates_df.groupBy("file_path")
        .agg(F.max(field_count(line, spec.separator, expected_width)).alias("width"))
        .filter(~F.col("width").eqNullSafe(expected_width))
    )
    malformed_df = candidates_df.filter("irregular_no IS NOT NULL")
    return rejected_df, malformed_df.withColumnRenamed("irregular_no", "line_no")


def merge_multiline_records(
    lines_df: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Reassemble records that were split by a line break inside a quoted field.

    A record ends where the file's running count of double quotes is even. Any remainder at the end
    of a file is a final record with ``complete`` false. Blank lines between records are dropped.

    The running count is computed per chunk of lines and offset by the totals of preceding chunks,
    so a large file is spread across many tasks. Only multiline records are shuffled again.
    """
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    parity_df = lines_df.select(
        "file_path",
        "line_no",
        "line",
        F.expr(f"line_no div {chunk_lines}").alias("stretch"),
        (quote_count % 2).alias("odd"),
    )

    def count_preceding_odd_lines(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum("odd").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("odd")

    chunk_key = ["file_path", "stretch"]
    offsets_df = (
        parity_df.groupBy(*chunk_key)
        .agg(F.sum("odd").alias("odd"))
        .select(
            *chunk_key,
            count_preceding_odd_lines(["file_path"], "stretch").alias("offset"),
        )
    )
    running_counts_df = parity_df.join(offsets_df, chunk_key).withColumn(
        "odd_before", F.col("offset") + count_preceding_odd_lines(chunk_key, "line_no")
    )
    is_single_line = (F.col("odd") == 0) & (F.col("odd_before") % 2 == 0)
    single_line_df = running_counts_df.filter(
        is_single_line & ~is_blank(F.col("line"))
    ).select(
        "file_path",
        F.col("line_no").alias("first_line_no"),
        F.lit(1).cast("bigint").alias("n_lines"),
        F.col("line").alias("record"),
        F.lit(True).alias("complete"),
    )
    # Lines with an odd number of quotes alternately open and close multiline records.
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_df = (
        running_counts_df.filter(~is_single_line)
        .groupBy("file_path", F.expr("odd_before div 2").alias("split_no"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("n_lines"),
            F.array_join(sorted_lines["line"], "\n").alias("record"),
            (F.sum("odd") == 2).alias("complete"),
        )
    )
    return single_line_df.unionByName(multiline_df.drop("split_no"))


def _csv_options(spec: TableSpec) -> dict[str, str]:
    return {"sep": spec.separator, **spec.csv_options}
