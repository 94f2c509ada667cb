"""The landing folder, in which each month's downloads lie as ``YYYY-MM/<name>``.

Tasks reach the files through ``pyarrow.fs``, so the folder may be on HDFS, S3, GCS, Azure or a
mount that all machines share.
"""

import re
import textwrap
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from registry_lake.sources.filesystem import Folder
from registry_lake.sources.scratch import create_scratch_folder

# ``file_path`` is the name a file was published under; ``location`` is its relative storage path.
FILES_SCHEMA = "file_path string, location string, size bigint"

_PLAIN_PATH = re.compile(r"[A-Za-z0-9][\w-]{0,99}/[A-Za-z0-9][\w.-]{0,199}", re.ASCII)
_ESCAPED_PATH = re.compile(r"_escaped/((?:[0-9a-f]{2}/?)*)\.file")
_INCOMING = "_incoming"
_LISTING_ROWS = 10_000


class LandingFolder:
    """A folder of downloaded files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.uri = Folder(spark, path).uri

    @classmethod
    def of(cls, downloads_df: DataFrame) -> "LandingFolder":
        """A temporary landing folder that holds these downloads."""
        landing = cls(
            downloads_df.sparkSession,
            create_scratch_folder(downloads_df.sparkSession, "landing"),
        )
        landing.receive(downloads_df).write.format("noop").mode("append").save()
        return landing

    def receive(self, downloads_df: DataFrame) -> DataFrame:
        """Write ``(file_path, content)`` rows as files when the returned listing is evaluated.

        A failed download (null content) is written as an empty file so that it leaves no gap in
        the shard numbering. Writes are idempotent: a retried task rewrites its files.
        """
        uri = self.uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = connect(uri)
            filesystem.create_dir(f"{root}/{_INCOMING}")
            for batch in batches:
                locations = [
                    _encode_location(path) for path in batch["file_path"].to_pylist()
                ]
                sizes = []
                for location, content in zip(locations, batch["content"], strict=True):
                    temp_path = f"{root}/{_INCOMING}/{uuid4().hex}"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        sizes.append(
                            stream.write(
                                content.as_buffer() if content.is_valid else b""
                            )
                        )
                    filesystem.create_dir(f"{root}/{location}".rpartition("/")[0])
                    filesystem.move(temp_path, f"{root}/{location}")
                yield _build_listing_batch(locations, sizes)

        return downloads_df.select("file_path", "content").mapInArrow(
            write_files, FILES_SCHEMA
        )

    def files(self, folders: Sequence[str] | None = None) -> DataFrame:
        """List all files, or those under the given top-level folders, in parallel by folder.

        Spark's built-in file sources skip empty files. They are needed here: a failed download
        must count as an invalid shard, not as a numbering gap that excludes all later shards.
        """
        uri = self.uri
        if folders is None:
            filesystem, root = connect(uri)
            entries = filesystem.get_file_info(fs.FileSelector(root))
            folders = [
                entry.base_name for entry in entries if entry.base_name != _INCOMING
            ]
        folders = list(folders)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = connect(uri)
            for index in (index for batch in batches for index in batch[0].to_pylist()):
                file_infos = [filesystem.get_file_info(f"{root}/{folders[index]}")]
                if file_infos[0].type == fs.FileType.Directory:
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(file_infos[0].path, recursive=True)
                    )
                file_infos = [entry for entry in file_infos if entry.is_file]
                for start in range(0, len(file_infos), _LISTING_ROWS):
                    chunk = file_infos[start : start + _LISTING_ROWS]
                    locations = [entry.path.removeprefix(f"{root}/") for entry in chunk]
                    yield _build_listing_batch(
                        locations, [entry.size for entry in chunk]
                    )

        n_tasks = max(1, min(len(folders), self.spark.sparkContext.defaultParallelism))
        return self.spark.range(0, len(folders), 1, n_tasks).mapInArrow(
            list_files, FILES_SCHEMA
        )


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    return filesystem, root.rstrip("/")


def _encode_location(file_path: str) -> str:
    """Return a download's storage path, hex-encoding unsafe names to prevent path traversal."""
    if _PLAIN_PATH.fullmatch(file_path):
        return file_path
    return f"_escaped/{'/'.join(textwrap.wrap(file_path.encode().hex(), 200))}.file"


def _decode_location(location: str) -> str:
    match = _ESCAPED_PATH.fullmatch(location)
    return bytes.fromhex(match[1].replace("/", "")).decode() if match else location


def _build_listing_batch(locations: list[str], sizes: list[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_path": pa.array(map(_decode_location, locations), pa.string()),
            "location": pa.array(locations, pa.string()),
            "size": pa.array(sizes, pa.int64()),
        }
    )
