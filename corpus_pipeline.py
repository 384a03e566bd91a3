"""Pipeline that turns raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema. See each operator for its handling of null, empty and duplicate values. Every stage accepts
an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.corpus import (
    filter_kept_documents,
    new_scratch_path,
    read_corpus,
    written,
)
from deskpulse.llm.exact_dedup import find_exact_duplicates
from deskpulse.llm.language import (
    filter_accepted_documents,
    extract_document_evidence,
    identify_languages,
)
from deskpulse.llm.language_model import LanguageModel
from deskpulse.llm.mixing import (
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
    sample_mix,
)
from deskpulse.llm.queries import bpe_round_trip
from deskpulse.llm.simhash import find_near_duplicates
from deskpulse.llm.vocabulary import Vocabulary
from deskpulse.workspace import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not identified as one of the languages in the ``lang`` column."""
    return filter_accepted_documents(
        docs,
        identify_languages(extract_document_evidence(docs), LanguageModel.fit(docs)),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest (smallest ``doc_id`` on ties)."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest ``doc_id`` in each cluster."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to cyclic weights of 1, 2, 3. Upsampled documents keep their ``doc_id``."""
    doc_sizes = measure_documents(docs)
    return sample_mix(docs, plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the ids and of the decoded text."""
    return bpe_round_trip(docs, Vocabulary.load(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``, materialising each output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = written(stage(spark, docs, sf_dir), output_path)
    return docs
