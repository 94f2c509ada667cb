"""Read ZIP archives as text lines.

Spark has no ZIP reader, so tasks decompress the first member of each archive as a stream of
line-aligned blocks. Memory use is independent of the member's size and nothing is extracted to
disk. Splitting blocks into lines and lines into fields happens in the JVM.

A checksum mismatch is only detected after the last byte. Archives are therefore validated in a
separate pass, so rows from a corrupt archive never have to be rolled back.
"""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_lake.functions.lines import field_pattern, is_blank, line_pattern
from registry_lake.sources.landing import LandingFolder, connect
from registry_lake.spec import TableSpec

OK = "ok"
UNREADABLE = "unreadable"
EMPTY = "empty"
WRONG_WIDTH = "wrong_width"
NOT_SELECTED = "not_selected"

BLOCK_CHARS = 1 << 20

# Target compressed input size per task.
TASK_BYTES = 32 << 20

_BLANK_LINE = re.compile(r"\n[\x00-\x09\x0b-\x20]*+(?=\n)")
_INSPECTION_SCHEMA = pa.schema(
    [("error", pa.string()), ("n_lines", pa.int64()), ("width", pa.int32())]
)


class StorageError(Exception):
    """A storage read failed. Unlike a corrupt archive, this fails the task so Spark retries it."""


@dataclass(frozen=True)
class Volume:
    """Size statistics for a set of archives, used to choose the partitioning."""

    n_files: int
    total_bytes: int
    largest_bytes: int

    @staticmethod
    def aggregates(size: Column) -> dict[str, Column]:
        """Return the aggregate expressions for these statistics, ignoring null ``size`` values."""
        return {
            "n_files": F.count(size),
            "total_bytes": F.coalesce(F.sum(size), F.lit(0)),
            "largest_bytes": F.coalesce(F.max(size), F.lit(0)),
        }

    @classmethod
    def from_facts(cls, metrics: Mapping[str, int]) -> "Volume":
        """Build an instance from the results of :meth:`aggregates`."""
        return cls(metrics["n_files"], metrics["total_bytes"], metrics["largest_bytes"])

    @classmethod
    def of(cls, files_df: DataFrame) -> "Volume":
        """Compute the size statistics of a file listing."""
        return cls(*files_df.agg(*cls.aggregates(F.col("size")).values()).first())

    def tasks(self, cores: int) -> int:
        """Return a task count that targets ``TASK_BYTES`` and uses idle cores on smaller loads."""
        return max(
            1, self.total_bytes // TASK_BYTES, min(cores, self.total_bytes >> 18)
        )


def check_shards(
    landing: LandingFolder,
    shards_df: DataFrame,
    specs: Sequence[TableSpec],
    selected: Column | bool = True,
) -> DataFrame:
    """Validate shards, adding ``status``, ``n_rows`` (0 unless loadable), ``width`` and ``error``.

    The status is unreadable, empty (only blank lines), wrong width (based on the field count of
    the first well-formed line) or ok. An invalid shard never fails the job or affects other
    shards. Shards that are not ``selected`` are marked ``NOT_SELECTED`` without being opened.
    """

    def lookup_by_table(values: Mapping[str, str | int]) -> Column:
        table = F.col("table_name")
        return F.coalesce(
            *(F.when(table == name, value) for name, value in values.items())
        )

    inspected_df = _inspect_archives(
        landing,
        _repartition_files(shards_df, Volume.of(shards_df)),
        wanted=F.lit(selected),
        separator=lookup_by_table({spec.name: spec.separator for spec in specs}),
        encoding=lookup_by_table({spec.name: spec.encoding for spec in specs}),
    )
    expected_width = lookup_by_table({spec.name: len(spec.columns) for spec in specs})
    status = (
        F.when(~F.lit(selected), NOT_SELECTED)
        .when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("n_lines") == 0, EMPTY)
        .when(F.col("width") == expected_width, OK)
        .otherwise(WRONG_WIDTH)
    )
    n_rows = F.when(status == OK, F.col("n_lines")).otherwise(0)
    return inspected_df.withColumns({"status": status, "n_rows": n_rows}).drop(
        "n_lines"
    )


def unpack_readable(
    landing: LandingFolder, files_df: DataFrame, encoding: str = TableSpec.encoding
) -> DataFrame:
    """Read the lines of the listed files, skipping any that are not valid archives."""
    volume = Volume.of(files_df)
    inspected_df = _inspect_archives(
        landing,
        _repartition_files(files_df, volume),
        F.lit(True),
        F.lit(""),
        F.lit(encoding),
    )
    readable_df = inspected_df.filter("error IS NULL").select(*files_df.columns)
    return unpack(landing, readable_df, encoding, volume)


def unpack(
    landing: LandingFolder, files_df: DataFrame, encoding: str, volume: Volume
) -> DataFrame:
    """Read the non-blank lines of validated archives as ``(file_path, line_no, line)``.

    Lines end at LF, CR LF or CR, and line numbers include blank lines. A member can only be
    decompressed sequentially, but parsing costs far more than decompression. When one large
    archive would cause skew, the blocks are repartitioned across all tasks before parsing.
    """
    uri = landing.uri

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            line_no = 1
            with filesystem.open_input_file(f"{root}/{file['location']}") as source:
                for block in _iter_text_blocks(source, encoding):
                    yield pa.record_batch(
                        {
                            "file_path": [file["file_path"]],
                            "start": [line_no],
                            "block": [block],
                        }
                    )
                    line_no += block.count("\n")

    blocks_df = _repartition_files(
        files_df.select("file_path", "location", "size"), volume
    ).mapInArrow(decompress_files, "file_path string, start bigint, block string")
    n_tasks = volume.tasks(files_df.sparkSession.sparkContext.defaultParallelism)
    if volume.largest_bytes > max(2 * volume.total_bytes / n_tasks, BLOCK_CHARS):
        blocks_df = blocks_df.repartition(n_tasks, "file_path", "start")
    return (
        blocks_df.select("file_path", "start", F.posexplode(F.split("block", "\n")))
        .selectExpr("file_path", "start + pos AS line_no", "col AS line")
        .filter(~is_blank(F.col("line")))
    )


def partition_by_size(files_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition a file listing so that each task gets roughly the same number of bytes.

    Each input partition assigns its files to tasks in serpentine order, largest first. The sort
    is a total order, so the assignment is deterministic across task retries.
    """
    slot = (F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()) % (
        2 * n_tasks
    )
    return (
        files_df.sortWithinPartitions(F.desc("size"), "file_path")
        .withColumn("_turn", slot.cast("int"))
        .repartitionById(n_tasks, F.least("_turn", 2 * n_tasks - 1 - F.col("_turn")))
        .drop("_turn")
    )


def _repartition_files(files_df: DataFrame, volume: Volume) -> DataFrame:
    """Repartition by file size; the listing itself is so small that it would run as one task."""
    n_tasks = volume.tasks(files_df.sparkSession.sparkContext.defaultParallelism)
    return partition_by_size(files_df, max(1, min(n_tasks, volume.n_files)))


def _inspect_archives(
    landing: LandingFolder,
    files_df: DataFrame,
    wanted: Column,
    separator: Column,
    encoding: Column,
) -> DataFrame:
    """Fully read each file where ``wanted`` is true and add ``error``, ``n_lines`` and ``width``."""
    uri = landing.uri
    option_columns = {"wanted": wanted, "separator": separator, "encoding": encoding}

    def inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = connect(uri)
        for batch in batches:
            stats = []
            for file in batch.to_pylist():
                if not file["wanted"]:
                    stats.append({})
                    continue
                with filesystem.open_input_file(f"{root}/{file['location']}") as source:
                    stats.append(
                        _compute_line_stats(
                            _iter_text_blocks(source, file["encoding"]),
                            file["separator"],
                        )
                    )
            stats_batch = pa.RecordBatch.from_pylist(stats, _INSPECTION_SCHEMA)
            yield pa.record_batch(
                batch.columns + stats_batch.columns,
                names=batch.schema.names + stats_batch.schema.names,
            )

    input_df = files_df.withColumns(option_columns)
    stats_schema = (
        StructType()
        .add("error", "string")
        .add("n_lines", "long")
        .add("width", "integer")
    )
    schema = StructType([*input_df.schema, *stats_schema])
    return input_df.mapInArrow(inspect_files, schema).drop(*option_columns)


def _compute_line_stats(
    blocks: Iterable[str], separator: str
) -> dict[str, str | int | None]:
    """Count non-blank lines and, given a separator, the fields in the first well-formed line."""
    n_lines, width = 0, None
    try:
        for block in blocks:
            n_lines += block.count("\n") - len(_BLANK_LINE.findall("\n" + block))
            if separator and width is None:
                width = _detect_field_count(block, separator)
    except (StorageError, MemoryError):
        raise
    except Exception as exc:
        # Catch broadly: the exception type varies by codec and by kind of corruption.
        return {"error": f"{type(exc).__name__}: {exc}"}
    return {"n_lines": n_lines, "width": width}


def _detect_field_count(block: str, separator: str) -> int | None:
    line_regex = re.compile(line_pattern(separator))
    field_regex = re.compile(re.escape(separator) + field_pattern(separator))
    for line in block.split("\n"):
        if max(line, default=" ") > " " and line_regex.fullmatch(line):
            return len(field_regex.findall(separator + line))
    return None


def _iter_text_blocks(source: pa.NativeFile, encoding: str) -> Iterator[str]:
    """Yield the first member's text in line-aligned blocks, with every line ending in LF."""
    with zipfile.ZipFile(
        io.BufferedReader(_StoredFile(source), BLOCK_CHARS)
    ) as archive:
        if not archive.infolist():
            raise zipfile.BadZipFile("the archive has no member")
        member = archive.open(archive.infolist()[0])
        with io.TextIOWrapper(member, encoding, errors="replace") as reader:
            while block := reader.read(BLOCK_CHARS) + reader.readline():
                yield block if block.endswith("\n") else block + "\n"


class _StoredFile(io.RawIOBase):
    """File wrapper that distinguishes storage failures from a corrupt archive's ``OSError``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._source.size())[whence]
        if position < 0:
            raise OSError("offset before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            n_bytes = min(len(buffer), self._source.size() - self._position)
            data = self._source.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
