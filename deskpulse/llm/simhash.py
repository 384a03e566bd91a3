"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index has a posting list
for each (position, byte value), and a candidate pair is verified only if it co-occurs in at least that many lists.

A single index over the whole corpus would have 2,048 posting lists, each with 1/256 of all fingerprints. The index is
therefore partitioned into cells of fingerprints that match on a set of anchor bytes, chosen so that every pair within
distance d shares a cell. Only the remaining bytes are indexed. See Charikar, "Similarity Estimation Techniques from
Rounding Algorithms" (2002), and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.batches import (
    lengths_to_offsets,
    slice_by_size,
    iter_text_slices,
    align_batches_to_groups,
)
from deskpulse.llm.corpus import document_key, null_to_empty, written
from deskpulse.operators.components import connected_components
from deskpulse.operators.joins import lookup_join

SEED = 42
POSITIONS = 8
CELL_SIZE = 1_024
MEETINGS_PER_STEP = 2**20


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null text and text without words have the fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                _majority_bits([_hash_shingles(text, shingle_words) for text in texts])
            )

    return fingerprint(F.coalesce(text, F.lit("")).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, with ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest
    ``doc_id``), ``kept`` (whether the row is that canonical document) and the ``key`` used by `filter_kept_documents`.
    All texts without words share one component. A row with a null ``doc_id`` is kept only if every ``doc_id`` in its
    component is null. Duplicate rows get the same result, and empty input produces empty output.
    """
    fingerprint = simhash(null_to_empty("text"), shingle_words).alias("fingerprint")
    hashed_docs = written(
        docs.select(document_key().alias("key"), "text").select("key", fingerprint)
    )
    nodes = written(hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = connected_components(
        find_spanning_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = written(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_keys = labeled.groupBy("root").agg(F.min("first").alias("keeper"))
    components = lookup_join(
        labeled.drop("first"), canonical_keys, ["root"], spread_by="fingerprint"
    )
    return lookup_join(
        hashed_docs, components, ["fingerprint"], spread_by="key"
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
        "key",
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 2, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that form the same components as all close pairs would.

    Cells with more than ``cell_size`` fingerprints are split on additional bytes. Splitting loses no pairs and leaves
    only ``max_distance`` bytes unconstrained, which bounds the cell size regardless of data skew.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3.")
    split_masks = _cell_masks(max_distance)
    assignments = fingerprints.select(
        "fingerprint", F.explode(_long_array(split_masks)).alias("anchors")
    )
    assignments = assignments.withColumn("cell", _cell_key(F.col("anchors")))
    oversized_cells = written(
        assignments.groupBy("cell").count().filter(F.col("count") > cell_size)
    )
    split_mask_map = F.map_from_arrays(
        _long_array(split_masks), F.array(*map(_long_array, split_masks.values()))
    )
    masks = F.when(F.isnull("count"), F.array("anchors")).otherwise(
        split_mask_map[F.col("anchors")]
    )
    cells = (
        lookup_join(assignments, oversized_cells, ["cell"], spread_by="fingerprint")
        .withColumn("mask", F.explode(masks))
        .select("anchors", _cell_key(F.col("mask")).alias("cell"), "fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cell_starts in align_batches_to_groups(batches, _find_cell_starts):
            simhashes = batch["fingerprint"].to_numpy()
            nodes, row_to_node = np.unique(simhashes, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_close_pairs(
                simhashes, batch["anchors"].to_numpy(), cell_starts, max_distance
            ):
                _merge_components(roots, row_to_node[left], row_to_node[right])
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "anchors")
        .mapInArrow(link, "node long, root long")
    )


def find_close_pairs(
    fingerprints: np.ndarray,
    anchors: np.ndarray,
    cell_starts: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each cell's pairs within Hamming distance ``max_distance``, in bounded batches."""
    n_rows = len(fingerprints)
    cell = np.repeat(np.arange(len(cell_starts)), np.diff(cell_starts, append=n_rows))
    row, position = np.nonzero(_longs_to_bytes(anchors) == 0)
    terms_per_row = len(row) // n_rows
    term = (cell[row] * POSITIONS + position) * 256 + _longs_to_bytes(fingerprints)[
        row, position
    ]
    order = np.argsort(term, kind="stable")
    postings = row[order]
    next_idx = np.argsort(order) + 1
    n_matches = np.searchsorted(term[order], term, side="right") - next_idx

    for row_slice in slice_by_size(
        n_matches.reshape(n_rows, terms_per_row).sum(axis=1), MEETINGS_PER_STEP
    ):
        entries = slice(row_slice.start * terms_per_row, row_slice.stop * terms_per_row)
        offsets = lengths_to_offsets(n_matches[entries])
        matches = postings[
            np.arange(offsets[-1])
            + np.repeat(next_idx[entries] - offsets[:-1], n_matches[entries])
        ]
        pairs, counts = np.unique(
            np.repeat(row[entries], n_matches[entries]) * n_rows + matches,
            return_counts=True,
        )
        shared_bytes = POSITIONS - terms_per_row + counts
        left, right = np.divmod(pairs[shared_bytes >= POSITIONS - max_distance], n_rows)
        is_close = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each hash array. Per-byte histograms count the bits in 8 passes instead of 64."""
    counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(hashes)) * 256, counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(hashes)).reshape(-1, 256)
        @ byte_to_bits
        for values in _longs_to_bytes(np.concatenate(hashes)).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _longs_to_bytes(longs: np.ndarray) -> np.ndarray:
    return longs.astype("<u8").view(np.uint8).reshape(-1, POSITIONS)


def _cell_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each anchor bitmask to the masks used to split its oversized cells.

    A close pair differs in at most ``max_distance`` of the four byte pairs, and in at most that many bytes within them.
    """

    def build_mask(excluded: Iterable[int]) -> int:
        return int.from_bytes(
            bytes(0 if pos in excluded else 255 for pos in range(POSITIONS)),
            "little",
            signed=True,
        )

    byte_pairs = [(pos, pos + 1) for pos in range(0, POSITIONS, 2)]
    free_sets = [
        tuple(chain(*differing_pairs))
        for differing_pairs in combinations(byte_pairs, max_distance)
    ]
    return {
        build_mask(free): [
            build_mask(subset) for subset in combinations(free, max_distance)
        ]
        for free in free_sets
    }


def _long_array(values: Iterable[int]) -> Column:
    return F.array(*(F.lit(value).cast("bigint") for value in values))


def _cell_key(mask: Column) -> Column:
    """Hash the masked fingerprint into a cell key. Collisions merge cells, which only adds candidate pairs."""
    return F.xxhash64("anchors", mask, mask.bitwiseAND(F.col("fingerprint")))


def _find_cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    cell = batch["cell"].to_numpy()
    anchors = batch["anchors"].to_numpy()
    return np.flatnonzero(
        np.append(True, (cell[1:] != cell[:-1]) | (anchors[1:] != anchors[:-1]))
    )


def _merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges in place to the union-find array ``roots``, which maps each node to its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
