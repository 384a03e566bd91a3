"""Builds and stores documents from upload events and OCR text blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ids import stable_uuid
from deskpulse.functions.numbers import floor_div, is_finite
from deskpulse.functions.text import form_decode, strip
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import accepted, null_if_rejected
from deskpulse.plans.uploads.events import parse_first_event_records
from deskpulse.sinks.partitions import bucket_by_hash, rebalance_by_partition
from deskpulse.sinks.routing import update_failures
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import SCHEMAS, read_table
from deskpulse.workspace import (
    materialize,
    materialize_if_needed,
    create_scratch_folder,
    run_concurrently,
)

CONSUMER = "documents"
FILE_KEYS = ["bucket_name", "filename"]
PAGE, LINE, WORD = "PAGE", "LINE", "WORD"
PROCESSED = "Processed"
# Blocks are sorted in slices of this many positions, so that a very long file is distributed across tasks.
BLOCKS_PER_SLICE = 10_000


def document_store(spark: SparkSession, source: str, output: str) -> Table:
    """Return the documents table, seeded from ``source``. New documents carry their upload event's ``envelope_id``."""
    schema = f"{SCHEMAS['parsed_documents']}, envelope_id bigint"
    initial_df = read_table(spark, source, "parsed_documents")
    table = Table(
        spark, f"{output}/documents", schema, keys=["document_id"], initial=initial_df
    )
    return bucket_by_hash(table, table.keys, expected=initial_df)


def stored_id() -> Column:
    """Return ``document_id`` for documents stored before any upload event was parsed, and null otherwise."""
    return F.when(F.isnull("envelope_id"), F.col("document_id")).alias("stored_id")


def failed_uploads(spark: SparkSession, output: str) -> Table:
    """Return the table of upload events that have not produced a document yet, with the latest error."""
    schema = "envelope_id bigint, bucket_name string, filename string, error string, payload string"
    return Table(spark, f"{output}/failed_uploads", schema, keys=["envelope_id"])


def concat_ocr_lines(blocks_df: DataFrame) -> DataFrame:
    """Concatenate each file's lines in order into ``extracted_text`` (empty if none) and flag ``has_null_line``."""

    def concat_in_order(position: Column, text: Column) -> Column:
        sorted_parts = F.sort_array(
            F.collect_set(
                F.when(text.isNotNull(), F.struct(position, text.alias("text")))
            )
        )
        return F.when(F.count(text) > 0, F.array_join(sorted_parts["text"], " "))

    is_line = F.col("block_type") == LINE
    slices_df = blocks_df.groupBy(
        *FILE_KEYS,
        floor_div(F.col("pos").cast("bigint"), BLOCKS_PER_SLICE).alias("stretch"),
    ).agg(
        concat_in_order(F.col("pos"), F.when(is_line, F.col("block_text"))).alias(
            "text"
        ),
        F.bool_or(is_line & F.isnull("block_text")).alias("has_null_line"),
    )
    return slices_df.groupBy(*FILE_KEYS).agg(
        strip(
            F.coalesce(concat_in_order(F.col("stretch"), F.col("text")), F.lit(""))
        ).alias("extracted_text"),
        F.bool_or("has_null_line").alias("has_null_line"),
    )


def parse_scan_events(events_df: DataFrame) -> DataFrame:
    """Return one row per scan upload event, with the decoded object key as ``filename``."""
    return (
        parse_first_event_records(events_df, CONSUMER)
        .withColumn("filename", form_decode("raw_key"))
        .drop("raw_key")
    )


def parse_uploads(scans_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each event from `parse_scan_events` with either its document or its ``error``.

    Two events for the same file produce two documents.
    """
    error = (
        F.when(F.isnull("filename"), "bad_event")
        .when(F.isnull("extracted_text"), "not_found")
        .when(F.col("has_null_line"), "bad_block")
    )
    document_cols = null_if_rejected(
        extracted_text=F.col("extracted_text"),
        status=F.lit(PROCESSED),
        document_id=stable_uuid("document", "envelope_id"),
    )
    scans_df = materialize_if_needed(scans_df)
    return (
        lookup_join(
            scans_df, concat_ocr_lines(blocks_df), FILE_KEYS, spread_by="envelope_id"
        )
        .withColumn("error", error)
        .select("envelope_id", *FILE_KEYS, "payload", "error", *document_cols)
    )


def store_uploads(
    scans_df: DataFrame, blocks_df: DataFrame, source: str, output: str, label: str = ""
) -> DataFrame:
    """Parse ``scans_df`` and write the results to `document_store` and `failed_uploads`. Returns each outcome."""
    spark = scans_df.sparkSession
    parsed_df = materialize(parse_uploads(scans_df, blocks_df))
    table = document_store(spark, source, output)

    def upsert_documents() -> None:
        documents_df = accepted(parsed_df).select(*table.read().columns)
        if table.is_written():
            table.upsert(rebalance_by_partition(documents_df, table), label)
        else:
            unchanged_df = table.read().join(documents_df, "document_id", "left_anti")
            table.replace(
                rebalance_by_partition(unchanged_df.unionByName(documents_df), table),
                label,
            )

    run_concurrently(
        spark,
        upsert_documents,
        lambda: update_failures(failed_uploads(spark, output), parsed_df, label),
    )
    return parsed_df


def document_parse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add a document to the store for each scan upload event.

    An event fails with ``bad_event`` if it has no filename, ``not_found`` if the file has no OCR blocks, and
    ``bad_block`` if a line has null text. Writes to ``documents`` and ``failed_uploads``. Returns the outcome of
    each event.
    """
    scans_df = parse_scan_events(read_table(spark, source, "object_events"))
    parsed_df = store_uploads(
        scans_df,
        read_table(spark, source, "ocr_blocks"),
        source,
        output or create_scratch_folder(spark),
    )
    return parsed_df.drop("bucket_name", "payload")


def ocr_line_stitch(spark: SparkSession, source: str) -> DataFrame:
    """Assemble the text of each scan and count its upload events. A scan with no events never produced a document."""
    scans_df = parse_scan_events(read_table(spark, source, "object_events"))
    event_counts_df = scans_df.groupBy(*FILE_KEYS).agg(
        F.count("*").alias("notifications")
    )
    text_df = concat_ocr_lines(read_table(spark, source, "ocr_blocks"))
    return text_df.join(event_counts_df, FILE_KEYS, "left").fillna({"notifications": 0})


def ocr_quality_report(
    spark: SparkSession, source: str, *, doubtful_below: float = 80.0
) -> DataFrame:
    """Count each scan's pages, words and null, blank or low-confidence lines, to catch bad scans before they are used.

    Returns one row per file. ``doubtful_lines`` counts the lines with confidence below ``doubtful_below``.
    """
    block_type = F.col("block_type")
    text = F.col("block_text")
    is_line = block_type == LINE
    blocks_df = read_table(spark, source, "ocr_blocks").select(
        *FILE_KEYS,
        "pos",
        block_type,
        (is_line & text.isNull()).alias("is_null"),
        (is_line & (strip(text) == "")).alias("is_blank"),
        F.when(is_line & is_finite("confidence"), F.col("confidence")).alias(
            "confidence"
        ),
    )
    return (
        blocks_df.distinct()
        .groupBy(*FILE_KEYS)
        .agg(
            F.count_if(block_type == PAGE).alias("pages"),
            F.count_if(is_line).alias("lines"),
            F.count_if(block_type == WORD).alias("words"),
            F.count_if("is_null").alias("null_lines"),
            F.count_if("is_blank").alias("blank_lines"),
            F.count_if(F.col("confidence") < doubtful_below).alias("doubtful_lines"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
