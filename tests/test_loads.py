"""Tests for batch job output tables across successive loads. All requests and messages are synthetic."""

import json
from pathlib import Path

import pytest

from deskpulse.catalog import get_all_jobs
from deskpulse.functions.payloads import MAX_STRING_CHARS
from deskpulse.plans.alerts.outbox import alert_publish, outbox_table
from deskpulse.plans.documents.parsing import document_parse
from deskpulse.plans.feedback.classifiers import word_rule
from deskpulse.plans.feedback.sentiment import feedback_backfill, feedback_sentiment
from deskpulse.plans.queue.lifecycle import ticket_queue_lifecycle
from deskpulse.plans.telemetry.changes import change_feed_replica
from deskpulse.plans.telemetry.history import (
    training_history_load,
    vitals_history_merge,
)
from deskpulse.plans.telemetry.intake import (
    TRAINING,
    VITALS,
    validate_deliveries,
    telemetry_quarantine,
)
from deskpulse.plans.telemetry.traffic import approx_active_athletes
from deskpulse.plans.tickets.intake import (
    ticket_intake_lenient,
    ticket_intake_strict,
    ticket_table_load,
)
from deskpulse.sources.tables import read_table
from tests.edge_tables import change, records, make_upload_record, vitals
from tests.support import (
    START,
    snapshot_tables,
    body,
    make_source,
    run_for_selected_tests,
    stored,
    collect_sorted_tuples,
)

RERUN_JOBS = """
    ticket_table_load alert_publish ticket_queue_lifecycle document_parse_and_ask feedback_sentiment
    training_history_load vitals_history_merge change_feed_replica anomaly_threshold_alerts dead_letter_redrive
    feedback_backfill document_parse_and_answer approx_active_athletes
""".split()


@pytest.fixture(scope="module")
def tables_after_two_runs(request, spark, edge_source, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("reruns")

    def run_and_snapshot(job_name):
        get_all_jobs()[job_name](spark, edge_source, f"{output_root}/{job_name}")
        return snapshot_tables(spark, f"{output_root}/{job_name}")

    return run_for_selected_tests(
        request, lambda name: [run_and_snapshot(name) for _ in range(2)]
    )


@pytest.mark.parametrize("name", RERUN_JOBS)
def test_rerun_is_idempotent(tables_after_two_runs, name):
    first_snapshot, second_snapshot = tables_after_two_runs[name].result()
    assert all(first_snapshot.values()) and second_snapshot == first_snapshot


def test_both_routes_and_overlapping_loads_share_one_ticket_table(
    spark, tmp_path, output
):
    requests = [
        (1, "ticket", START, "{}"),
        (2, "ticket", START, body(name=None, issue="", status="Closed")),
        (3, "portal", START, body(customer_name="Ann", issue="x")),
        (4, "portal", START, body(name="Ann", issue="x")),
        (5, "ticket", START, "[1]"),
        (6, "ticket", START, "{}"),
    ]
    first_source = make_source(tmp_path / "first", api_requests=requests[:4])
    ticket_intake_lenient(spark, first_source, output)
    assert collect_sorted_tuples(
        ticket_intake_strict(spark, first_source, output), "request_id", "status_code"
    ) == [(3, 200), (4, 500)]
    tickets_df = ticket_table_load(
        spark, make_source(tmp_path / "second", api_requests=requests[2:]), output
    )
    assert collect_sorted_tuples(
        tickets_df.drop("ticket_id", "route", "received_at")
    ) == [
        (1, "Unknown", "No description", "Open", None, None),
        (2, None, "", "Open", None, None),
        (3, "Ann", None, None, "x", "Normal"),
        (6, "Unknown", "No description", "Open", None, None),
    ]
    rejected_requests = stored(
        spark, output, "refused_requests", "request_id", "error", "body"
    )
    assert rejected_requests == [
        (4, "missing_field", requests[3][3]),
        (5, "malformed", "[1]"),
    ]


def test_each_topic_has_its_own_outbox(spark, tmp_path, output):
    source = make_source(
        tmp_path / "source",
        api_requests=[(1, "alert", START, None), (2, "alert", START, "")],
    )
    for topic in ("pager", "../mail [eu]"):
        alert_publish(spark, source, output, topic=topic)
        published_df = outbox_table(spark, output, topic).read()
        assert collect_sorted_tuples(
            published_df, "request_id", "topic", "subject"
        ) == [(1, topic, "Automated System Alert")]
    assert len(list(Path(output, "outbox").iterdir())) == 2


def test_queue_tables_store_unexpired_messages_with_bodies(spark, edge_source, output):
    ticket_queue_lifecycle(spark, edge_source, output)
    bodies = dict(
        collect_sorted_tuples(
            read_table(spark, edge_source, "ticket_messages"), "message_id", "body"
        )
    )
    expected = {
        "oversize_messages": [9],
        "main_queue": [14, 16],
        "dead_letter_queue": [4, 5, 7, 8, 11, 12],
    }
    for table, message_ids in expected.items():
        assert stored(spark, output, table, "message_id", "body") == [
            (message_id, bodies[message_id]) for message_id in message_ids
        ]


def test_uploads_are_added_to_existing_documents_or_recorded_as_failures(
    spark, tmp_path, output
):
    payloads = [
        records(make_upload_record("a+b")),
        records(make_upload_record("a%20b"), make_upload_record("x")),
        records(make_upload_record("gone")),
        records(),
    ]
    blocks = [("PAGE", None), ("LINE", "a"), ("WORD", "a"), ("LINE", ""), ("LINE", "b")]
    source = make_source(
        tmp_path / "source",
        object_events=[
            (envelope_id, "documents", START, payload)
            for envelope_id, payload in enumerate(payloads)
        ],
        ocr_blocks=[
            ("main", "a b", pos, 1, *block, 90.0) for pos, block in enumerate(blocks)
        ],
        parsed_documents=[("old", "old.pdf", "Old text", "Processed")],
    )
    document_parse(spark, source, output)
    documents = stored(
        spark, output, "documents", "envelope_id", "filename", "extracted_text"
    )
    assert documents == [
        (None, "old.pdf", "Old text"),
        (0, "a b", "a  b"),
        (1, "a b", "a  b"),
    ]
    failed_uploads = stored(
        spark, output, "failed_uploads", "envelope_id", "error", "payload"
    )
    assert failed_uploads == [(2, "not_found", None), (3, "bad_event", records())]


def test_json_result_uses_latest_event_per_key(spark, tmp_path, output):
    events = [
        (2, make_upload_record("a/b.txt", "other")),
        (1, make_upload_record("a/b.txt")),
        (3, make_upload_record("a%2Fb.txt")),
    ]
    source = make_source(
        tmp_path / "source",
        object_events=[
            (envelope_id, "feedback", START, records(record))
            for envelope_id, record in events
        ],
        feedback_objects=[
            (1, "main", "a/b.txt", START, b"profit", None),
            (2, "other", "a/b.txt", START, b"", None),
        ],
    )
    feedback_sentiment(spark, source, output)
    lines = [
        line
        for file in Path(output, "feedback_results").rglob("part-*.json")
        for line in file.open()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "result_key": "result-a/b.txt.json",
            "original_file": "a/b.txt",
            "sentiment": "NEUTRAL",
            "scores": {"Positive": 0.0, "Negative": 0.0, "Neutral": 1.0, "Mixed": 0.0},
            "envelope_id": 2,
            "object_id": 2,
        }
    ]
    assert stored(spark, output, "failed_feedback", "envelope_id", "error") == [
        (3, "not_found")
    ]


def test_invalid_record_or_batch_does_not_affect_valid_records(spark, tmp_path, output):
    bodies = [body(activity="run"), body(athlete=""), body(activity="swim")]
    batches = [
        (1, "training", START, records(*({"body": text} for text in bodies))),
        (2, "training", START, "{x"),
    ]
    history_df = training_history_load(
        spark, make_source(tmp_path / "source", record_batches=batches), output
    )
    assert collect_sorted_tuples(history_df) == [
        ("Unknown", "0000-00-00T00:00:00Z", "swim", "Processed", 1)
    ]
    assert stored(spark, output, "refused_records") == [
        (1, 1, "training", "empty", "athlete", bodies[1]),
        (2, -1, "training", "malformed_batch", None, "{x"),
    ]


def test_out_of_order_delivery_does_not_overwrite_newer_record(spark, tmp_path, output):
    for seq, hr in ((9, 160), (3, 150)):
        messages = [(seq, seq, "vitals", None, START, vitals("ann", "t", hr))]
        history = [("ann", "t", 1.0, 1.0), ("bob", "t", 2.0, 2.0)]
        source = make_source(
            tmp_path / str(seq), telemetry_messages=messages, vitals_history=history
        )
        merged_df = vitals_history_merge(spark, source, output)
    assert collect_sorted_tuples(merged_df, "athlete_id", "hr", "last_seq") == [
        ("ann", 160.0, 9),
        ("bob", 2.0, None),
    ]


def test_replayed_insert_does_not_restore_deleted_row(spark, tmp_path, output):
    insert_batch = (
        1,
        "changes",
        START,
        records(change("INSERT", "t", "150"), change("MODIFY", "u")),
    )
    delete_batch = (2, "changes", START, records(change("REMOVE", "t")))
    for name, batches in {
        "all": [insert_batch, delete_batch],
        "again": [insert_batch],
    }.items():
        assert change_feed_replica(
            spark, make_source(tmp_path / name, record_batches=batches), output
        ).isEmpty()
    assert stored(spark, output, "skipped_changes", "envelope_id", "pos", "error") == [
        (1, 1, "no_image")
    ]


def test_every_delivery_is_either_accepted_or_quarantined(spark, edge_source):
    messages_df = read_table(spark, edge_source, "telemetry_messages")
    processed_seqs = collect_sorted_tuples(
        telemetry_quarantine(spark, edge_source), "seq"
    )
    for queue in (VITALS, TRAINING):
        processed_seqs += collect_sorted_tuples(
            validate_deliveries(messages_df, queue).filter("error IS NULL"), "seq"
        )
    assert sorted(processed_seqs) == collect_sorted_tuples(
        messages_df.filter("queue_name <> 'other'"), "seq"
    )


def test_daily_counts_include_late_deliveries_without_double_counting(
    spark, tmp_path, output
):
    messages = [
        (seq, seq, "vitals", None, START, vitals(f"athlete {seq}", "t"))
        for seq in range(102)
    ]
    loads = {
        "day": (messages[:100], 100),
        "late": (messages[100:101], 101),
        "everything": (messages, 102),
    }
    for name, (load, count) in loads.items():
        estimates_df = approx_active_athletes(
            spark, make_source(tmp_path / name, telemetry_messages=load), output
        )
        assert collect_sorted_tuples(estimates_df) == [
            (START.date(), count, count, count)
        ]


def test_successful_retry_removes_event_from_failure_table(spark, tmp_path, output):
    uploads = [
        ("documents", "late"),
        ("documents", "never"),
        ("feedback", "late"),
        ("feedback", "never"),
    ]
    events = [
        (envelope_id, consumer, START, records(make_upload_record(key)))
        for envelope_id, (consumer, key) in enumerate(uploads)
    ]
    late_data = {
        "ocr_blocks": [("main", "late", 0, 1, "LINE", "a", 90.0)],
        "feedback_objects": [(1, "main", "late", START, b"a", None)],
    }
    for name, tables in {"before": {}, "after": late_data}.items():
        source = make_source(tmp_path / name, object_events=events, **tables)
        document_parse(spark, source, output)
        feedback_sentiment(spark, source, output)
    assert stored(spark, output, "failed_uploads", "envelope_id") == [(1,)]
    assert stored(spark, output, "failed_feedback", "envelope_id") == [(3,)]


def test_classifies_only_files_with_events_then_backfills_missing_results(
    spark, tmp_path, output
):
    files = [
        (object_id, "main", key, START, key.encode(), None)
        for object_id, key in enumerate("abc")
    ]
    events = [(1, "feedback", START, records(make_upload_record("b")))]
    source = make_source(
        tmp_path,
        object_events=events,
        feedback_objects=[*files, (9, "main", "z", START, None, None)],
    )
    classifier_inputs = []

    def spy_classifier(df):
        classifier_inputs.append(collect_sorted_tuples(df, "text"))
        return word_rule(df)

    for job in (feedback_sentiment, feedback_backfill, feedback_backfill):
        job(spark, source, output, model=spy_classifier)
    assert classifier_inputs == [[("b",)], [("a",), ("c",)], []]
    assert stored(spark, output, "unreadable_feedback", "object_key", "error") == [
        ("z", "no_content")
    ]


def test_body_exceeding_json_parser_limit_is_rejected_as_too_large(
    spark, tmp_path, output
):
    requests = [
        (extra, "ticket", START, body(log="x" * (MAX_STRING_CHARS + extra)))
        for extra in (0, 1)
    ]
    tickets_df = ticket_table_load(
        spark, make_source(tmp_path, api_requests=requests), output
    )
    assert collect_sorted_tuples(tickets_df, "request_id") == [(0,)]
    assert stored(spark, output, "refused_requests", "request_id", "error") == [
        (1, "too_large")
    ]
