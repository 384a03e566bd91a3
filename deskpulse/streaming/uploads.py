"""Streaming jobs that process uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import epoch_micros
from deskpulse.plans.documents.parsing import (
    FILE_KEYS,
    parse_scan_events,
    document_store,
    failed_uploads,
    store_uploads,
    stored_id,
)
from deskpulse.plans.feedback.classifiers import (
    Classifier,
    choose_classifier,
    classify_feedback_files,
)
from deskpulse.plans.feedback.sentiment import (
    OBJECT_KEYS,
    RESULT_SCHEMA,
    analyse_events,
    parse_feedback_events,
    failed_events_table,
    build_file_results,
    flatten_scores,
    result_table,
    store_results,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.files import FILE_VERSION_COLUMNS, list_files, read_files
from deskpulse.streaming.lookups import Lookup
from deskpulse.streaming.runner import Trigger, run_stream
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently


def stream_document_parse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Add a document to the document store for each incoming upload notification.

    Writes to ``documents``, which is seeded with the existing documents, and to ``failed_uploads``.
    """
    output = output or create_scratch_folder(spark)
    documents = document_store(spark, source, output)
    ocr_lookup = Lookup(
        spark, source, "ocr_blocks", f"{output}/lookups/document_parse", FILE_KEYS
    )

    def parse_batch(batch_df: DataFrame, label: str) -> None:
        scans_df = materialize(batch_df, read_in=spark)
        store_uploads(scans_df, ocr_lookup.rows_for(scans_df), source, output, label)

    scans_df = parse_scan_events(trigger.follow(spark, source, "object_events"))
    run_stream(
        scans_df,
        "document_parse",
        output,
        parse_batch,
        trigger,
        compact=[documents, failed_uploads(spark, output)],
    )
    return documents.read().select(
        "document_id",
        stored_id(),
        "envelope_id",
        "filename",
        "extracted_text",
        "status",
    )


def stream_feedback_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | Classifier | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Classify each feedback file as its notification arrives. Use this for buckets too large to list repeatedly.

    Like the batch job, writes to ``feedback_results`` and ``failed_feedback``. Returns ``feedback_results``.
    """
    output = output or create_scratch_folder(spark)
    classifier = choose_classifier(spark, model)
    results = result_table(spark, output)
    object_lookup = Lookup(
        spark,
        source,
        "feedback_objects",
        f"{output}/lookups/feedback_events",
        OBJECT_KEYS,
    )

    def classify_batch(batch_df: DataFrame, label: str) -> None:
        batch_events_df = materialize(batch_df, read_in=spark)
        store_results(
            analyse_events(
                batch_events_df, object_lookup.rows_for(batch_events_df), classifier
            ),
            output,
            label,
        )

    events_df = parse_feedback_events(trigger.follow(spark, source, "object_events"))
    run_stream(
        events_df,
        "feedback_events",
        output,
        classify_batch,
        trigger,
        compact=[results, failed_events_table(spark, output)],
    )
    return results.read().select(
        "result_key", "original_file", "envelope_id", "sentiment", *flatten_scores()
    )


def stream_feedback_reuploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | Classifier | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Consume a single bucket's upload log and upsert the result of each key's latest upload into ``upload_results``.

    Uploads may arrive out of order. Empty uploads are ignored. Uploads that are not valid UTF-8 go to
    ``unreadable_uploads`` and leave the previous result unchanged.
    """
    output = output or create_scratch_folder(spark)
    classifier = choose_classifier(spark, model)
    order_cols = ["created_micros", "object_id"]
    schema = f"{RESULT_SCHEMA}, created_micros bigint, object_id bigint"
    results = Table(
        spark,
        f"{output}/upload_results",
        schema,
        ["result_key"],
        order_cols,
        format="json",
    )
    quarantine = Table(
        spark,
        f"{output}/unreadable_uploads",
        "object_id bigint, original_file string",
        ["object_id"],
    )

    def classify_batch(batch_df: DataFrame, label: str) -> None:
        timestamped_df = batch_df.withColumn(
            "created_micros", epoch_micros(F.col("created_at"))
        )
        _store_classified(timestamped_df, classifier, results, quarantine, label)

    uploads_df = (
        trigger.follow(spark, source, "feedback_objects")
        .filter(F.octet_length("content") > 0)
        .drop("label")
    )
    run_stream(
        uploads_df,
        "feedback_reuploads",
        output,
        classify_batch,
        trigger,
        compact=[results, quarantine],
    )
    return results.read().select(
        "original_file", "result_key", "sentiment", *flatten_scores()
    )


def stream_feedback_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | Classifier | None = None,
    exclude: str | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Poll ``source``, whose subfolders are buckets, and write a JSON sentiment result for each new or changed file.

    Each micro-batch lists the folder once and processes non-empty files whose size and modification time are not in
    ``handled_files``, skipping paths that match ``exclude``. Writes to ``folder_results`` and ``unreadable_files``.
    Uploads that are not valid UTF-8 leave the previous result unchanged.
    """
    output = output or create_scratch_folder(spark)
    classifier = choose_classifier(spark, model)
    keys = ["bucket_name", "original_file"]
    results = Table(
        spark,
        f"{output}/folder_results",
        f"bucket_name string, {RESULT_SCHEMA}",
        keys,
        format="json",
    )
    quarantine = Table(
        spark,
        f"{output}/unreadable_files",
        "bucket_name string, original_file string",
        keys,
    )
    processed_files = Table(
        spark,
        f"{output}/handled_files",
        "path string, size_bytes bigint, modified_nanos bigint",
        ["path"],
    )

    def classify_changed_files(tick_df: DataFrame, label: str) -> None:
        files_df = list_files(spark, source, exclude).filter("size_bytes > 0")
        changed_df = materialize(
            files_df.join(processed_files.read(), FILE_VERSION_COLUMNS, "left_anti")
        )
        if not changed_df.isEmpty():
            # Omit commit labels: a replayed batch may find additional files, and the upserts are idempotent.
            _store_classified(
                read_files(changed_df, source),
                classifier,
                results,
                quarantine,
                label="",
            )
            processed_files.upsert(changed_df)

    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    run_stream(
        ticks_df,
        "feedback_folder",
        output,
        classify_changed_files,
        trigger,
        compact=[results, quarantine, processed_files],
    )
    score_cols = flatten_scores(["positive", "negative", "mixed", "neutral"])
    return results.read().select(*keys, "result_key", "sentiment", *score_cols)


def _store_classified(
    files_df: DataFrame,
    classifier: Classifier,
    results: Table,
    quarantine: Table,
    label: str,
) -> None:
    classified_df = materialize(
        classify_feedback_files(files_df, classifier).hint("rebalance")
    )
    unreadable_df = classified_df.filter(F.isnull("sentiment")).withColumnRenamed(
        "object_key", "original_file"
    )
    run_concurrently(
        files_df.sparkSession,
        lambda: results.upsert(build_file_results(classified_df), label),
        lambda: quarantine.upsert(unreadable_df, label),
    )
