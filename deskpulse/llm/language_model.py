"""Naive Bayes model over hashed byte trigrams for computing per-language text likelihoods."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.batches import lengths_to_offsets, iter_text_slices
from deskpulse.llm.corpus import null_to_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 2_000
BUCKETS = 2**16
# Fraction of each language's probability mass distributed uniformly, to allow for names, numbers and foreign words.
SMOOTHING = 0.2
# Every byte is part of three trigrams, so the raw likelihood counts its evidence three times.
OVERLAP = 3

# Translation table that lowercases A-Z and maps non-letter ASCII bytes to spaces.
_TO_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the trigram buckets, with one row per entry in ``languages``.

    The last language is `UNDETERMINED`, which has a uniform distribution and scores highest when no other fits.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
    ) -> LanguageModel:
        """Fit the model on the full ``text`` of about ``sample_per_language`` rows per ``lang``, sampled by hash.

        Rows with a null or undetermined ``lang`` are ignored. If no rows remain, the model has no known languages.
        """
        labelled_docs = labelled_docs.filter(F.col("lang") != UNDETERMINED)
        doc_counts = dict(
            sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        counts = np.zeros((len(doc_counts) + 1, BUCKETS))
        if doc_counts:
            lang_index = (
                F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
            )
            sample_bucket = F.pmod(
                F.xxhash64("doc_id", "text"),
                F.get(F.lit(list(doc_counts.values())), lang_index),
            )
            sample = labelled_docs.filter(sample_bucket < sample_per_language)
            observed = _count_trigrams(
                sample.select(
                    lang_index.alias("number"),
                    null_to_empty("text").cast("binary").alias("text"),
                )
            )
            counts[observed["number"].to_numpy(), observed["bucket"].to_numpy()] = (
                observed["count"].to_numpy()
            )
        totals = counts.sum(axis=1, keepdims=True)
        probs = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / BUCKETS)
        return cls(
            (*doc_counts, UNDETERMINED),
            np.log((1 - SMOOTHING) * probs + SMOOTHING / BUCKETS).astype(np.float32),
        )

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the log likelihood of the full text for each language, or null if the text has no letters."""
        # Pad with an extra bucket for positions between words, which contribute zero to the score.
        broadcast_log_probs = spark.sparkContext.broadcast(
            np.pad(self.log_probabilities, ((0, 0), (0, 1)))
        )

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                buckets, starts = _hash_trigrams(texts)
                sums = np.array(
                    [
                        np.add.reduceat(row.take(buckets), starts, dtype=float)
                        for row in broadcast_log_probs.value
                    ]
                )
                offsets = pa.array(np.arange(len(texts) + 1) * len(sums), pa.int32())
                yield pa.ListArray.from_arrays(
                    offsets, sums.T.ravel() / OVERLAP, mask=pa.array(sums[-1] == 0)
                )

        return score(F.coalesce(text, F.lit("")).cast("binary"))


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte of the joined ``texts``, and each text's start offset."""
    letters = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(_TO_LETTERS), np.uint8
    ).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = np.where(
        letters[1:-1] == 32, BUCKETS, (trigrams * np.uint32(2_654_435_761)) >> 16
    )
    return (
        buckets.astype(np.intp),
        lengths_to_offsets([len(text) + 1 for text in texts])[:-1],
    )


def _count_trigrams(sample: DataFrame) -> pa.Table:
    """Count the trigrams in ``sample``, returning at most one row per language and bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_index in batch["number"].unique():
                slices = iter_text_slices(
                    [batch["text"].filter(pc.equal(batch["number"], lang_index))]
                )
                counts = sum(
                    np.bincount(_hash_trigrams(texts)[0], minlength=BUCKETS + 1)
                    for texts in slices
                )
                buckets = np.flatnonzero(counts[:BUCKETS])
                yield pa.record_batch(
                    {
                        "number": pa.repeat(lang_index, len(buckets)),
                        "bucket": buckets,
                        "count": counts[buckets],
                    }
                )

    partial_counts = sample.mapInArrow(
        count_partition, "number int, bucket bigint, count bigint"
    )
    return (
        partial_counts.groupBy("number", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
