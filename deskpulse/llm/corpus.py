"""Corpus table schemas and helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.keyed import top_n_per_key
from deskpulse.operators.rows import spread
from deskpulse.session import default_settings
from deskpulse.workspace import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the table ``<source>/<table_name>.parquet``."""
    return spread(
        spark.read.schema(SCHEMAS[table_name]).parquet(f"{source}/{table_name}.parquet")
    )


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables shuffle file cleanup while writing a table.

    The output survives executor loss, so its shuffle files can be deleted immediately.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. ``path`` must not exist and defaults to a shared scratch path."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with shuffle_cleanup(spark):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a directory path in shared scratch space that does not exist yet."""
    return f"{create_scratch_folder(spark)}/rows"


def document_key() -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or duplicated.

    The key sorts by ``doc_id``, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` marked as ``kept`` in ``keep_flags``."""
    # Cast the key up front: an implicit cast to nullable fields in the join would stop the window reusing its partitioning.
    keyed_docs = docs.select(
        document_key().cast(keep_flags.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    kept_docs = keyed_docs.join(
        keep_flags.filter("kept").select("key").distinct(), "key"
    )
    return top_n_per_key(kept_docs, ["key"], ["key"], 1).select("row.*")
