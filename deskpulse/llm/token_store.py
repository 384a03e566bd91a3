"""Binary storage for token ids, using zstandard-compressed byte or bit planes.

The token ids of all documents are sorted by ascending ``doc_id`` and split into shard files, and each shard into chunks
with a fixed number of ids. A chunk is transposed into planes, one for each byte or bit of an id. High-order planes are
nearly constant, so compressing each plane separately gives a better ratio than compressing the raw ids.

    <folder>/shard-0000000.planes   concatenated chunks
    <folder>/index/                 Parquet, one row per chunk; written last, so it marks the store as complete

A chunk consists of its id count (uint32), the bits per plane and the number of planes (uint8 each), the size of each
plane (uint32), and the planes as zstandard frames, least significant first. All integers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse import folders
from deskpulse.llm.batches import lengths_to_offsets
from deskpulse.llm.corpus import written
from deskpulse.llm.files import create_file, open_file
from deskpulse.operators.ordered import quantile_slices
from deskpulse.session import get_shuffle_partitions

IDS_PER_CHUNK = 2**16
CHUNKS_PER_READ = 16
PLANE_BITS = {"byte": 8, "bit": 1}

_HEADER_FORMAT = "<IBB"
# ``doc_ids`` and ``doc_lengths`` list the documents that start in the chunk; ``skip`` is the first one's token offset.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "byte_offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_ids": pa.int64(),
        "skip": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)


def pack_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Serialize ``ids`` as a chunk of separately compressed planes, using only as many as the largest id needs."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames = [
        compressor.compress(plane if plane_bits == 8 else np.packbits(plane & 1))
        for plane in planes
    ]
    sizes = np.array([len(frame) for frame in frames], "<u4")
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(ids), plane_bits, len(frames)),
            sizes.tobytes(),
            *frames,
        ]
    )


def unpack_chunk(stream: pa.NativeFile) -> np.ndarray:
    """Read the token ids of the chunk at the current ``stream`` position. A corrupt plane raises a checksum error."""
    n_ids, plane_bits, n_planes = struct.unpack(
        _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
    )
    ids = np.zeros(n_ids, np.int32)
    for plane_idx, size in enumerate(
        struct.unpack(f"<{n_planes}I", stream.read(4 * n_planes))
    ):
        plane = np.frombuffer(zstandard.decompress(stream.read(size)), np.uint8)
        values = plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)
        ids |= values.astype(np.int32) << (plane_idx * plane_bits)
    return ids


def write_tokens(
    encoded_df: DataFrame,
    folder: str,
    end_id: int = 0,
    planes: Literal["byte", "bit"] = "byte",
    chunk_ids: int = IDS_PER_CHUNK,
) -> DataFrame:
    """Write each row's ``ids``, followed by ``end_id``, to a new ``folder`` and return the chunk index.

    A null or empty array is stored as just ``end_id``; a null or negative element raises an error. Null ``doc_id``
    values sort first. Rows with a duplicate ``doc_id`` are all stored, ordered by ``ids``. Empty input produces an
    empty index.
    """
    spark = encoded_df.sparkSession
    plane_bits = PLANE_BITS[planes]
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    folder = folders.qualify_path(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in groupby(
            _iter_documents(batches, end_id), itemgetter(0)
        ):
            with create_file(_shard_path(folder, shard)) as stream:
                for idx, (ids, entry) in enumerate(_iter_chunks(documents, chunk_ids)):
                    packed = pack_chunk(ids, plane_bits)
                    location = {
                        "shard": shard,
                        "chunk": idx,
                        "byte_offset": stream.tell(),
                        "n_bytes": len(packed),
                    }
                    stream.write(packed)
                    yield pa.RecordBatch.from_pylist(
                        [{**location, "n_ids": len(ids), **entry}], _INDEX_SCHEMA
                    )

    docs = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    sharded_docs = docs.withColumn(
        "shard", quantile_slices(docs.select("doc_id"), "doc_id")
    )
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "ids"
    )
    chunks = written(
        sorted_docs.mapInArrow(write_shards, from_arrow_schema(_INDEX_SCHEMA))
    )

    # The unpartitioned window is safe: there are only a few shards per shuffle partition, regardless of token count.
    running_total = F.sum("size").over(Window.orderBy("shard"))
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shards = shards.select("shard", (running_total - F.col("size")).alias("start"))
    index = chunks.join(F.broadcast(shards), "shard").withColumn(
        "start", F.col("start") + F.col("chunk") * chunk_ids
    )
    return written(index, f"{folder}/index")


def read_tokens(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` (including the end id) and ``start`` (its global token offset).

    ``between`` is an optional inclusive ``doc_id`` range. Only the chunks containing those documents are read.
    """
    folder = folders.qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index").where(F.size("doc_ids") > 0)
    if between:
        index = index.where(
            (F.array_max("doc_ids") >= between[0])
            & (F.array_min("doc_ids") <= between[1])
        )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_chunk(shard: int, byte_offset: int) -> tuple[np.ndarray, int]:
            with open_file(_shard_path(folder, shard)) as stream:
                stream.seek(byte_offset)
                return unpack_chunk(stream), stream.tell()

        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offsets = entry["skip"] + lengths_to_offsets(entry["doc_lengths"])
            parts = []
            n_remaining = offsets[-1]
            position = entry["byte_offset"]
            while n_remaining > 0:
                part, position = load_chunk(entry["shard"], position)
                parts.append(part)
                n_remaining -= len(part)
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), np.concatenate(parts)
            )
            doc_ids = pa.array(entry["doc_ids"], pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": entry["start"] + offsets[:-1], "ids": ids}
            )

    splits = index.repartition(
        get_shuffle_partitions(spark),
        "shard",
        F.floor(F.col("chunk") / CHUNKS_PER_READ),
    )
    docs = splits.sortWithinPartitions("start").mapInArrow(
        read_chunks, "doc_id bigint, start bigint, ids array<int>"
    )
    return docs.where(F.col("doc_id").between(*between)) if between else docs


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.planes"


def _iter_documents(
    batches: Iterable[pa.RecordBatch], end_id: int
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    end_token = np.array([end_id], np.int32)
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy()
        if ids.min(initial=end_id) < 0:
            raise ValueError("Token ids must not be negative.")
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        for row, (shard, doc_id) in enumerate(
            zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist())
        ):
            yield shard, doc_id, np.concatenate(
                [ids[offsets[row] : offsets[row + 1]], end_token]
            )


def _iter_chunks(
    documents: Iterable[tuple], chunk_ids: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Split the documents' token ids into chunks, yielding each with index fields for the documents starting in it."""
    parts = []
    n_buffered = 0
    entry = {"doc_ids": [], "doc_lengths": []}
    for _, doc_id, ids in documents:
        entry.setdefault("skip", n_buffered)
        entry["doc_ids"].append(doc_id)
        entry["doc_lengths"].append(len(ids))
        while len(ids) >= (free_slots := chunk_ids - n_buffered):
            yield np.concatenate([*parts, ids[:free_slots]]), entry
            ids = ids[free_slots:]
            parts = []
            n_buffered = 0
            entry = {"doc_ids": [], "doc_lengths": []}
        parts.append(ids)
        n_buffered += len(ids)
    if n_buffered:
        yield np.concatenate(parts), entry
