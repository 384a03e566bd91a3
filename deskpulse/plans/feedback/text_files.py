"""Load a directory of text files into a DataFrame with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import strict_utf8
from deskpulse.sources.files import scan_folder


def decode_files(files: DataFrame) -> DataFrame:
    """Return each file's size and either its decoded text or an ``error``. Invalid bytes are never replaced."""
    size = F.octet_length("content").cast("bigint")
    error = F.when(F.isnull("size_bytes"), "unreadable").when(
        F.isnull("file_text"), "invalid_utf8"
    )
    return files.select(
        "bucket_name",
        "object_key",
        size.alias("size_bytes"),
        strict_utf8(F.col("content")).alias("file_text"),
    ).withColumn("error", error)


def text_folder_scan(
    spark: SparkSession, source: str, *, exclude: str | None = None
) -> DataFrame:
    """Read every file under ``source`` as strict UTF-8, treating its subdirectories as buckets.

    Invalid files do not fail the scan, and no file names are skipped by default. To skip some, such as checksum files,
    pass a path regex as ``exclude``.
    """
    return decode_files(scan_folder(spark, source, exclude))
