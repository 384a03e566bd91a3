"""Input table schemas and readers. Each table is a file or directory at ``<source>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse import folders

SCHEMAS = {
    # Gateway request log. Rows with the same request_id are duplicates.
    "api_requests": "request_id bigint, route string, received_at timestamp_ntz, body string",
    # Messages sent to the ticket queue. Rows with the same message_id are duplicates.
    "ticket_messages": "message_id bigint, sent_at timestamp_ntz, body string",
    # Delivery attempts for ticket messages, ordered by seq. Rows with the same seq are duplicates.
    "delivery_attempts": "seq bigint, message_id bigint, attempted_at timestamp_ntz, succeeded boolean",
    # Object-created event notifications.
    "object_events": "envelope_id bigint, consumer string, received_at timestamp_ntz, payload string",
    # Customer feedback files, some of them manually labelled.
    "feedback_objects": (
        "object_id bigint, bucket_name string, object_key string, created_at timestamp_ntz, content binary, "
        "label string"
    ),
    # OCR output for scanned files. Rows with the same bucket_name, filename and pos are duplicates.
    "ocr_blocks": (
        "bucket_name string, filename string, pos int, page_no int, block_type string, block_text string, "
        "confidence double"
    ),
    # Previously stored documents.
    "parsed_documents": "document_id string, filename string, extracted_text string, status string",
    # Snapshots of news search results, many per URL.
    "news_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    # Raw responses from hosted models. Rows with the same response_id are duplicates.
    "model_responses": "response_id bigint, kind string, responded_at timestamp_ntz, request_id bigint, body string",
    # Deliveries from the athletes' queues, ordered by seq. A redelivery has the same message_id and a new seq.
    "telemetry_messages": (
        "seq bigint, message_id bigint, queue_name string, sender_id string, sent_at timestamp_ntz, body string"
    ),
    # Batches of queue or change records as delivered to consumers, ordered by envelope_id.
    "record_batches": "envelope_id bigint, feed string, received_at timestamp_ntz, payload string",
    # Historical readings, one per athlete_id and reading_ts.
    "vitals_history": "athlete_id string, reading_ts string, hr double, pace double",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing files as they arrive, oldest first."""
    # Never drop late-arriving files. By default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source}/{name}.parquet"
    # The file source requires a directory or a glob, so a single file is read through a glob that matches only it.
    return reader.parquet(
        f"{source}/{{{name}}}.parquet" if folders.is_file(spark, path) else path
    )
