"""Read and write WARC 1.1 records and files (ISO 28500).

Each record is a row with binary ``head`` and ``payload`` columns. ``head`` holds the WARC header and the HTTP header,
if present, byte for byte. A serialized record consists of the head, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import closing
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import folders
from deskpulse.llm.batches import SLICE_BYTES
from deskpulse.llm.corpus import written
from deskpulse.llm.files import create_file, open_file

FILE_BYTES = 2**30
RECORD_END = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def header_field(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if the field is missing."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_warc(
    records: DataFrame,
    folder: str,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``records`` to ``.warc.gz`` files in a new ``folder``, with one gzip member per record.

    Returns the manifest (one row per file), which is written last, to ``_manifest``. File names and contents are
    deterministic, so a retried task overwrites its own files. Empty input produces no WARC files.
    """
    if folders.exists(records.sparkSession, folder):
        raise FileExistsError(folder)
    folder = folders.qualify_path(records.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(
                head.as_py() + (payload.as_py() or b"") + RECORD_END,
                compression_level,
                mtime=0,
            )
            for batch in batches
            for head, payload in zip(batch["head"], batch["payload"])
        )
        for file_idx, first_member in enumerate(members):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.gz"
            )
            n_records = 0
            with create_file(f"{folder}/{file_name}") as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    n_records += 1
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    sorted_records = records.select("head", "payload").sortWithinPartitions(
        F.xxhash64("head"), "head", "payload"
    )
    return written(
        sorted_records.mapInArrow(write_files, "file string, n_records bigint"),
        f"{folder}/_manifest",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in ``folder``. Files are streamed; a corrupt file raises an error."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with closing(open_file(path)) as raw:
                stream = io.BufferedReader(
                    pa.CompressedInputStream(raw, "gzip")
                    if path.endswith(".gz")
                    else raw
                )
                yield from _to_record_batches(parse_records(stream))

    return files.mapInArrow(read_files, "head binary, payload binary")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in an uncompressed stream."""
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not (version.startswith(b"WARC/") and length_match):
            raise ValueError(f"Not the header of a WARC record: {header[:200]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"A record does not have its stated length: {header[:200]!r}"
            )
        payload_start = 0
        if _HTTP_CONTENT_TYPE.search(header):
            payload_start = (
                blank_line.end()
                if (blank_line := _BLANK_LINE.search(block))
                else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]


def _to_record_batches(
    records: Iterator[tuple[bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    for first_record in records:
        heads, payloads, batch_bytes = [], [], 0
        for head, payload in chain([first_record], records):
            heads.append(head)
            payloads.append(payload)
            batch_bytes += len(head) + len(payload)
            if batch_bytes >= SLICE_BYTES:
                break
        yield pa.record_batch({"head": heads, "payload": payloads})
