"""List and read individual files on the executors, so that no single node holds the full listing.

Paths are opened with PyArrow, which supports local and mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import BinaryType, StructField, StructType

from cityloom.operators.relational import union_all
from cityloom.runtime import (
    materialize_with_metrics,
    create_local_df,
    get_compute_partition_count,
)
from cityloom.sources import filesystem

LISTING_SCHEMA = "path string, length bigint"

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 2**20


def list_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursively list the relative ``path`` and ``length`` of every file under ``base_dir``, including empty files.

    Directories at the same depth are listed in parallel. Names that start with ``_`` or ``.`` are skipped.
    """
    base_uri = filesystem.qualify_path(spark, base_dir)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_filesystem(base_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = arrow_fs.get_file_info(
                fs.FileSelector(f"{root}/{parent}".rstrip("/"))
            )
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                visible_entries = [
                    info
                    for info in entries[start : start + _ENTRIES_PER_BATCH]
                    if info.base_name[0] not in "_."
                ]
                paths = [
                    parent + info.base_name + "/" * (info.type == fs.FileType.Directory)
                    for info in visible_entries
                ]
                lengths = pa.array([info.size for info in visible_entries], pa.int64())
                yield pa.record_batch(
                    {"path": pa.array(paths, pa.string()), "length": lengths}
                )

    is_dir, file_dfs = col("path").endswith("/"), []
    dirs_df = create_local_df(spark, [("",)], "path string")
    dir_count = 1
    while dir_count:
        entries_df = dirs_df.repartition(
            min(dir_count, get_compute_partition_count(spark)), "path"
        ).mapInArrow(list_entries, LISTING_SCHEMA)
        entries_df, metrics = materialize_with_metrics(
            entries_df, folders=count_if(is_dir)
        )
        file_dfs.append(entries_df.filter(~is_dir))
        dirs_df = entries_df.filter(is_dir)
        dir_count = metrics["folders"]
    return union_all(file_dfs)


def with_content(files_df: DataFrame, base_dir: str) -> DataFrame:
    """Add the ``content`` of each ``path`` in a batch or streaming file listing; null for empty or missing files."""
    base_uri = filesystem.qualify_path(files_df.sparkSession, base_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_filesystem(base_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_read_content(arrow_fs, f"{root}/{path}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = files_df.repartition(
        get_compute_partition_count(files_df.sparkSession), "path"
    )
    return repartitioned_df.mapInArrow(
        read_partition,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )


def _read_content(arrow_fs: fs.FileSystem, path: str) -> bytes | None:
    try:
        with arrow_fs.open_input_stream(path, compression=None) as file:
            return file.read() or None
    except FileNotFoundError:
        return None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
