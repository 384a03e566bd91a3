"""Reports that run one operator on a full corpus table and summarize its output, one row per document or page."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.archive import archive_pages, build_page_index, restore_records
from deskpulse.llm.bpe import decode_ids, encode_documents
from deskpulse.llm.corpus import new_scratch_path, read_corpus
from deskpulse.llm.exact_dedup import find_exact_duplicates
from deskpulse.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from deskpulse.llm.language_model import LanguageModel
from deskpulse.llm.licenses import distinct_labels, scan_licenses
from deskpulse.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from deskpulse.llm.simhash import find_near_duplicates
from deskpulse.llm.token_store import read_tokens, write_tokens
from deskpulse.llm.vocabulary import Vocabulary, encode_text
from deskpulse.llm.warc import read_warc, write_warc

# DuckDB equivalent of `exact_duplicate_report`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER best_first AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)
WINDOW best_first AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)
"""


def source_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the sampled word count per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    sizes = measure_documents(read_corpus(spark, source, "documents"))
    mix = count_copies(sizes, plan_mix(sizes, assign_cyclic_weights(sizes)))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's license labels and the count and positions of its pinned detections."""
    scanned = scan_licenses(read_corpus(spark, source, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.pinned)
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum ``doc_id`` in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus(spark, source, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report which copy of each document is kept by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, source, "documents")).drop(
        "identity", "key"
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of every document and page, using a model trained on the document labels.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read_corpus(spark, source, "documents")
    pages = read_corpus(spark, source, "pages")
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(evidence, LanguageModel.fit(docs)).select(
        "key.doc_id",
        "page_id",
        "language",
        "confidence",
        "accepted",
        "text_language",
        "declared",
        "host",
    )


def token_store_report(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Write all token IDs to binary files, read them back, and report each document's offset, length and checksum."""
    store_path = new_scratch_path(spark)
    token_ids = encode_text(F.col("text"), Vocabulary.load(spark, tokenizer))
    write_tokens(
        read_corpus(spark, source, "documents").select(
            "doc_id", token_ids.alias("ids")
        ),
        store_path,
    )

    @F.arrow_udf("bigint")
    def crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, offsets = (
                batch.values.to_numpy().astype("<i4", copy=False),
                batch.offsets.to_pylist(),
            )
            yield pa.array(
                [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
                pa.int64(),
            )

    return read_tokens(spark, store_path).select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def web_archive_report(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, export the archive as WARC files, and return an index of the exported records."""
    archive_path = new_scratch_path(spark)
    warc_path = new_scratch_path(spark)
    archive_pages(read_corpus(spark, source, "pages"), archive_path)
    write_warc(restore_records(spark, archive_path), warc_path)
    return build_page_index(read_warc(spark, warc_path))


def bpe_round_trip_report(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and hashes of the token IDs and decoded text."""
    return bpe_round_trip(
        read_corpus(spark, source, "documents"), Vocabulary.load(spark, tokenizer)
    ).drop("ids")


def bpe_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row; return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``."""
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
        "ids",
    )
