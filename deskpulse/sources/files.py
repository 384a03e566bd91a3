"""Lists and reads binary files laid out as ``<root>/<bucket_name>/<object_key>``.

Spark's file source silently skips empty files and names that start with ``_`` or ``.``, which are valid object keys,
and its streaming source does not detect overwritten files. Tasks therefore use Arrow filesystems (local and mounted
paths, ``s3``, ``gs`` and ``hdfs``) to list directories and to read the files that Spark cannot.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse import folders
from deskpulse.session import get_shuffle_partitions
from deskpulse.workspace import materialize

# Directories are repartitioned across tasks at each level up to this depth; below it, each task lists recursively.
DISTRIBUTED_LISTING_LEVELS = 3
# Backoff in seconds before each retry of a file read. Once exhausted, the task fails and Spark retries it.
RETRY_DELAYS = (0.2, 1.0, 5.0)
# Columns that identify a file version, distinguishing successive uploads to the same path.
FILE_VERSION_COLUMNS = ["path", "size_bytes", "modified_nanos"]

_LISTING_SCHEMA = pa.schema(
    zip(
        [*FILE_VERSION_COLUMNS, "is_folder"],
        [pa.string(), pa.int64(), pa.int64(), pa.bool_()],
    )
)
_READ_BATCH_BYTES = 32 * 2**20


def list_files(spark: SparkSession, root: str, exclude: str | None = None) -> DataFrame:
    """Recursively list each file's `FILE_VERSION_COLUMNS`, skipping relative paths that match ``exclude``."""
    uri = to_arrow_uri(spark, root)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    entries = (
        spark.range(1, numPartitions=1)
        .select(F.lit("").alias("path"), F.lit(True).alias("is_folder"))
        .to(schema)
    )
    for level in range(DISTRIBUTED_LISTING_LEVELS + 1):
        entries = entries.mapInArrow(
            partial(_expand_folders, uri, level == DISTRIBUTED_LISTING_LEVELS), schema
        )
        if level < DISTRIBUTED_LISTING_LEVELS:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    return _exclude_paths(entries, exclude).select(*FILE_VERSION_COLUMNS)


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files into ``bucket_name``, ``object_key`` and ``content`` columns.

    ``content`` is null if the file no longer exists or access is denied.
    """
    spark = listing_df.sparkSession
    paths = listing_df.select("path").repartition(get_shuffle_partitions(spark), "path")
    files = paths.mapInArrow(
        partial(_read_contents, to_arrow_uri(spark, root)),
        "path string, content binary",
    )
    return files.select(*_split_bucket_and_key(F.col("path")), "content")


def scan_folder(
    spark: SparkSession, root: str, exclude: str | None = None
) -> DataFrame:
    """Read every file in `list_files` using Spark's file source, falling back to `read_files` for those it skips."""
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
    )
    # Hadoop cannot open a file with a colon in its name. A metadata filter prunes these before they are opened.
    files = files.where(~F.col("_metadata.file_name").contains(":"))
    relative_path = F.substr(
        "path", F.lit(len(folders.qualify_path(spark, root)) + 2)
    ).alias("path")
    loaded_df = materialize(
        _exclude_paths(files.select(relative_path, "content"), exclude)
    )
    skipped_df = list_files(spark, root, exclude).join(loaded_df, "path", "left_anti")
    return loaded_df.select(
        *_split_bucket_and_key(F.col("path")), "content"
    ).unionByName(read_files(skipped_df, root))


def read_content(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing or access is denied.

    Other I/O errors may be transient, so they are retried before being raised.
    """
    for delay in (*RETRY_DELAYS, None):
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None
        except OSError:
            if delay is None:
                raise
            time.sleep(delay)


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a Spark path to an Arrow filesystem URI."""
    return quote(
        re.sub("^s3[an]:", "s3:", folders.qualify_path(spark, root)), safe=":/@"
    )


def _exclude_paths(files: DataFrame, exclude: str | None) -> DataFrame:
    return files.where(~F.col("path").rlike(exclude)) if exclude else files


def _split_bucket_and_key(path: Column) -> list[Column]:
    return [
        F.regexp_extract(path, "^([^/]*)/", 1).alias("bucket_name"),
        F.regexp_replace(path, "^[^/]*/", "").alias("object_key"),
    ]


def _expand_folders(
    uri: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = fs.FileSystem.from_uri(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_LISTING_SCHEMA)
        for folder in batch["path"].filter(is_folder).to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=to_any_depth)
            )
            file_types = (
                [fs.FileType.File]
                if to_any_depth
                else [fs.FileType.File, fs.FileType.Directory]
            )
            entries = [
                dict(
                    zip(
                        _LISTING_SCHEMA.names,
                        (
                            info.path[len(base) + 1 :],
                            info.size,
                            info.mtime_ns,
                            not info.is_file,
                        ),
                    )
                )
                for info in file_infos
                if info.type in file_types
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _read_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = fs.FileSystem.from_uri(uri)
    for batch in batches:
        paths = batch["path"]
        contents = []
        buffered_bytes = 0
        for files_read, path in enumerate(paths.to_pylist(), 1):
            contents.append(read_content(filesystem, f"{base}/{path}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _READ_BATCH_BYTES or files_read == len(paths):
                buffered_paths = paths[files_read - len(contents) : files_read]
                yield pa.record_batch(
                    {"path": buffered_paths, "content": pa.array(contents, pa.binary())}
                )
                contents, buffered_bytes = [], 0
