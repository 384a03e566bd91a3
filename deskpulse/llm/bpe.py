"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of token pieces.

Each distinct word is encoded once. A bounded set of the most frequent words is resolved with a broadcast join. Only
occurrences of the remaining words go through a shuffle join, so a frequent word never becomes a hot key.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.batches import concat_by_offsets, iter_list_slices, iter_text_slices
from deskpulse.llm.corpus import new_scratch_path, null_to_empty, written
from deskpulse.llm.vocabulary import Encoder, Vocabulary
from deskpulse.workspace import scratch_scope

# Limits for the broadcast table: number of words and bytes per word.
MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 32

# Split only at guaranteed token boundaries: before whitespace, between letters and punctuation, and after a single
# newline. The tokenizer handles finer splits, so its Unicode version does not have to match the JVM's.
_SPACE = r"\p{IsWhite_Space}"
_WORD = rf"\n(?!{_SPACE})|{_SPACE}*+(?:\p{{L}}++(?=[{_SPACE}\p{{Punct}}])|[^{_SPACE}]++)|{_SPACE}++"


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``occurrences`` and ``packed`` token ids."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for words in iter_text_slices(batches):
            yield encoder.encode_words(pa.array(words, pa.string()))

    words = docs.select(F.explode(_words(null_to_empty("text"))).alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("packed", encode("word"))
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to the tokenizer's output for the full ``text``.

    Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are each encoded from their own text.
    ``max_common_words`` limits the size of the broadcast table and does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    rare_ids_path = new_scratch_path(spark)
    with scratch_scope(spark):
        word_table = written(build_word_table(texts, vocabulary))
        is_common = _is_common(word_table, max_common_words)
        common_words = word_table.filter(is_common).select("word", "packed")
        rare_ids = written(
            _collect_rare_word_ids(texts, common_words, word_table.filter(~is_common)),
            rare_ids_path,
        )
        token_ids = _join_by_position(
            _words(texts.text), rare_ids.rare, common_words, vocabulary
        )
    join_condition = texts.doc_id.eqNullSafe(rare_ids.doc_id) & (
        texts.text_hash == rare_ids.text_hash
    )
    return texts.join(rare_ids, join_condition, "left").select(
        texts.doc_id, token_ids.alias("ids")
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text by looking up each id in the broadcast vocabulary.

    Special tokens are included as text. A null or empty array decodes to an empty string, unknown ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(vocabulary.pieces(), pa.binary())
        vocab_ids = pa.array(range(len(pieces)), pa.int32())
        for id_lists in batches:
            for row_slice, offsets in iter_list_slices(id_lists):
                tokens = pieces.take(
                    pc.index_in(id_lists[row_slice].flatten(), vocab_ids)
                ).fill_null(b"")
                yield pa.array(
                    [
                        text.decode(errors="replace")
                        for text in concat_by_offsets(tokens, offsets)
                    ],
                    pa.string(),
                )

    return decode(ids)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short words.

    The frequency cutoff comes from a log-scale histogram with eight bins per doubling.
    """
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    frequency_bin = F.floor(8 * F.log2("occurrences"))
    for bin_index, count in sorted(
        word_table.filter(is_short).groupBy(frequency_bin).count().collect(),
        reverse=True,
    ):
        limit -= count
        if limit < 0:
            return is_short & (frequency_bin > bin_index)
    return is_short


def _collect_rare_word_ids(
    texts: DataFrame, common_words: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """For each text with words not in ``common_words``, collect those words' packed token ids in position order."""

    def is_new_position(entry: Column, index: Column) -> Column:
        """Check that the position differs from the previous entry's, since duplicate rows repeat each position."""
        return ~entry.position.eqNullSafe(F.get("rare", index - 1).position)

    return (
        texts.select(
            "doc_id",
            "text_hash",
            F.posexplode(_words(texts.text)).alias("position", "word"),
        )
        .join(F.broadcast(common_words.select("word")), "word", "left_anti")
        .join(rare_words, "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("position", "packed"))).alias("rare"))
        .withColumn("rare", F.filter("rare", is_new_position).packed)
    )


def _join_by_position(
    words: Column, rare_ids: Column, common_words: DataFrame, vocabulary: Vocabulary
) -> Column:
    """Look up token ids for ``words`` in ``common_words``, filling unmatched positions from ``rare_ids`` in order.

    The lookup operates on whole arrays, which avoids exploding each text into rows and shuffling to regroup them.
    """
    parquet_buffer = io.BytesIO()
    pq.write_table(
        common_words.toArrow().sort_by("word"),
        parquet_buffer,
        compression="zstd",
        use_dictionary=False,
    )
    broadcast_table = common_words.sparkSession.sparkContext.broadcast(
        parquet_buffer.getvalue()
    )

    @F.arrow_udf("array<int>")
    def lookup_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lookup_table = pq.ParquetFile(pa.BufferReader(broadcast_table.value)).read(
            use_threads=False
        )
        lookup_words, lookup_ids = (
            column.combine_chunks() for column in lookup_table.columns
        )
        for word_lists, rare_id_lists in batches:
            for row_slice, offsets in iter_list_slices(word_lists):
                packed_ids = lookup_ids.take(
                    pc.index_in(word_lists[row_slice].flatten(), lookup_words)
                )
                merged_ids = pc.replace_with_mask(
                    packed_ids, packed_ids.is_null(), rare_id_lists[row_slice].flatten()
                )
                yield vocabulary.id_lists(concat_by_offsets(merged_ids, offsets))

    return lookup_token_ids(words, rare_ids)
