"""Exact deduplication by deterministic block naming, in built-in functions only.

Texts are cut into blocks of a fixed size. Sorting gives every distinct block an integer name, then every distinct pair
of adjacent names, and so on until one name is left of each text. Values are compared themselves, and hashes only say
where they are sorted, so different texts cannot get one identity. See Karp, Miller and Rosenberg, "Rapid
Identification of Repeated Patterns in Strings, Trees and Arrays" (1972).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    new_scratch_path,
    null_to_empty,
    written,
)
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import evaluate_once
from deskpulse.operators.skew import hot_keys
from deskpulse.workspace import scratch_scope

BLOCK_CHARS = 4_096
# A name is a value's rank within its bucket followed by the bucket; an identity is a name followed by its level.
SORT_BUCKETS = 2**24
MAX_LEVELS = 32


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group the documents whose ``text`` is the same without its ASCII white space, and choose the one that stays.

    Gives each document ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text as compared),
    its group's ``identity``, and the ``key`` that `kept_documents` needs. The longest original text stays, then the
    smallest ``doc_id``, with null last. Null, empty and blank texts are equal. Rows that repeat both ``doc_id`` and
    ``text`` are one document. An empty table gives no rows.
    """
    folder = new_scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        blocks = written(_split_into_blocks(docs, block_chars))
        facts = (
            blocks.filter("position = 0")
            .select("key", "n_chars", "text_sha256")
            .distinct()
        )
        documents = written(facts.join(_compute_content_ids(blocks), "key"), folder)
    groups = documents.groupBy("identity").agg(
        F.min(F.struct(-F.col("n_chars"), "key")).key.alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(documents, groups, ["identity"], spread_by="key").select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "identity",
        "key",
    )


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """A row per block, with the text's ``width`` in blocks. An empty text is one empty block."""
    texts = evaluate_once(
        docs.select("doc_id", "text"),
        key=document_key(),
        n_chars=F.length(null_to_empty("text")),
        bare=F.regexp_replace(null_to_empty("text"), f"[{ASCII_WHITESPACE}]", ""),
    )
    cut = F.regexp_extract_all("bare", F.lit(rf"(?s).{{1,{block_chars}}}+|\A\z"), 0)
    texts = evaluate_once(
        texts, blocks=cut, text_sha256=F.sha2("bare", 256)
    ).withColumn("width", F.size("blocks"))
    blocks = texts.select(
        "key",
        "n_chars",
        "text_sha256",
        "width",
        F.posexplode("blocks").alias("position", "value"),
    )
    return _with_hash(
        blocks.withColumn(
            "text_sha256", F.when(F.col("position") == 0, F.col("text_sha256"))
        )
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Each ``key`` with its ``identity``. Equal texts have equally many blocks, and so end on the same level."""
    widest = blocks.agg(F.max("width")).first()[0] or 1
    levels = [_assign_value_ids(blocks)]
    for _ in range((widest - 1).bit_length()):
        levels.append(
            _assign_value_ids(
                written(_pair_adjacent_ids(levels[-1].filter("width > 1")))
            )
        )
    ended = (
        names.filter("width = 1").select(
            "key", (F.col("name") * MAX_LEVELS + level).alias("identity")
        )
        for level, names in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, ended)
        .groupBy("key")
        .agg(F.min("identity").alias("identity"))
    )


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace each ``value`` by its ``name``.

    Of a value too frequent for one task a single stand-in is sorted, and its name is broadcast: `hot_keys` finds a
    bounded number of them, and none is larger than a block.
    """
    place = ["key", "width", "position"]
    hot = list(hot_keys(values, ["hash"]))
    is_hot = F.xxhash64("hash").isin(hot)
    stand_ins = values.filter(is_hot).select("hash", "value").distinct()
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("value"))
        .cast("bigint")
    )
    ranked = written(
        values.filter(~is_hot)
        .unionByName(stand_ins, allowMissingColumns=True)
        .withColumn("bucket", F.pmod("hash", F.lit(SORT_BUCKETS)))
        .withColumn("name", (rank - 1) * SORT_BUCKETS + F.col("bucket"))
        .select(*place, "name", F.when(F.isnull("key"), F.col("value")).alias("value"))
    )
    names = ranked.filter(F.isnotnull("key")).select(*place, "name")
    if not hot:
        return names
    hot_names = F.broadcast(ranked.filter(F.isnull("key")).select("value", "name"))
    return names.unionByName(
        written(values.filter(is_hot).join(hot_names, "value").select(*place, "name"))
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Make a value of each two neighbours. The last name of an odd number is paired with -1."""
    is_left = F.col("position") % 2 == 0
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(is_left, -1).otherwise(F.col("name")))
    halved = names.groupBy(
        "key",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    )
    return _with_hash(
        halved.agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))
    )


def _with_hash(values: DataFrame) -> DataFrame:
    return values.withColumn("hash", F.xxhash64("value"))
