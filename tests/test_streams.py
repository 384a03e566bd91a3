"""Test that streaming results match a single batch run, regardless of micro-batch boundaries or failure points."""

import re
import threading
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from deskpulse.catalog import get_all_jobs
from deskpulse.crosscheck import load_equivalent_sql
from deskpulse.plans.alerts.outbox import alert_publish, outbox_table
from deskpulse.session import default_settings
from deskpulse.sinks.tables import Table
from deskpulse.streaming.lookups import Lookup
from deskpulse.streaming.requests import (
    stream_alert_outbox,
    stream_headline_reports,
    stream_ticket_intake,
)
from deskpulse.streaming.runner import Trigger
from deskpulse.streaming.telemetry import stream_vitals_change_feed
from tests.edge_tables import EDGE_TABLES, page, vitals
from tests.support import (
    LARGE_INPUT_SETTINGS,
    START,
    add_file,
    assert_matches_sql,
    connect,
    make_source,
    run_for_selected_tests,
    stop_at_write,
    stored,
    collect_sorted_tuples,
)

# Stream name -> (source table, whether out-of-order files are supported, sink table for write failure injection).
STREAMS = {
    "stream_ticket_intake": ("api_requests", True, "tickets"),
    "stream_alert_outbox": ("api_requests", True, "outbox/topic-alerts"),
    "stream_question_answers": ("api_requests", True, "answers"),
    "stream_company_sentiment": ("api_requests", True, "company_totals"),
    "stream_document_parse": ("object_events", True, "documents"),
    "stream_feedback_events": ("object_events", True, "feedback_results"),
    "stream_feedback_reuploads": ("feedback_objects", True, "upload_results"),
    "stream_training_history": ("telemetry_messages", True, "training"),
    "stream_vitals_history": ("record_batches", True, "vitals_from_batches"),
    "stream_dead_letter_route": ("delivery_attempts", False, "dead_letters"),
    "stream_vitals_change_feed": ("telemetry_messages", False, "vitals_changes"),
    "stream_message_dedup": ("telemetry_messages", False, "message_log"),
    "stream_vitals_hourly": ("telemetry_messages", False, "hourly_vitals"),
}


def split_into_files(table, out_of_order):
    rows = EDGE_TABLES[table]
    if out_of_order:
        return rows[1::2], rows[::2]
    rows = sorted(rows, key=lambda row: row[0])
    late_duplicates = rows[:30] if table == "delivery_attempts" else []
    return rows[:18], rows[18:] + late_duplicates


def stopped_after_writing(spark, folder, name):
    job, (source_table, out_of_order, sink_table) = get_all_jobs()[name], STREAMS[name]
    first_rows, second_rows = split_into_files(source_table, out_of_order)
    source = make_source(folder / name, **{**EDGE_TABLES, source_table: first_rows})
    output = f"{folder}/{name}/output"
    job(spark, source, output)
    # Add two files so that the micro-batches have different task counts.
    add_file(source, source_table, second_rows[:5])
    add_file(source, source_table, second_rows[5:])
    with stop_at_write(f"{output}/{sink_table}"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        job(spark, source, output)
    return job(spark, source, output).toArrow()


def stopped_before_writing(spark, folder, name):
    job, (source_table, out_of_order, sink_table) = get_all_jobs()[name], STREAMS[name]
    first_rows, second_rows = split_into_files(source_table, out_of_order)
    source = make_source(folder / name, **{**EDGE_TABLES, source_table: first_rows})
    output = f"{folder}/{name}/output"
    add_file(source, source_table, second_rows)
    write_failure = stop_at_write(f"{output}/{sink_table}", written=False)
    with write_failure, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        job(spark, source, output, trigger=Trigger(files_per_batch=1))
    return job(spark, source, output, trigger=Trigger(files_per_batch=1)).toArrow()


@pytest.fixture(scope="module")
def after_late_stop(request, spark, tmp_path_factory):
    return run_for_selected_tests(
        request, partial(stopped_after_writing, spark, tmp_path_factory.mktemp("late"))
    )


@pytest.fixture(scope="module")
def after_early_stop(request, spark, tmp_path_factory):
    with default_settings(spark, LARGE_INPUT_SETTINGS):
        return run_for_selected_tests(
            request,
            partial(stopped_before_writing, spark, tmp_path_factory.mktemp("early")),
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_restart_and_failure_between_write_and_checkpoint(
    after_late_stop, edge_source, name
):
    assert_matches_sql(
        after_late_stop[name].result(), connect(edge_source), load_equivalent_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    ["stream_dead_letter_route", "stream_vitals_change_feed", "stream_message_dedup"],
)
def test_stream_loses_no_data_on_failure_before_write(
    after_early_stop, edge_source, name
):
    assert_matches_sql(
        after_early_stop[name].result(), connect(edge_source), load_equivalent_sql(name)
    )


def test_rejected_requests_are_deduplicated(spark, tmp_path, output):
    invalid_requests = [(1, "portal", START, "{}")]
    source = make_source(tmp_path / "source", api_requests=invalid_requests)
    add_file(source, "api_requests", invalid_requests)
    assert stream_ticket_intake(
        spark, source, output, trigger=Trigger(files_per_batch=1)
    ).isEmpty()
    assert stored(spark, output, "refused_requests", "request_id", "error") == [
        (1, "missing_field")
    ]


def test_stream_with_interval_trigger_keeps_running(spark, tmp_path, output):
    source = make_source(tmp_path / "source", api_requests=[(1, "alert", START, None)])
    stream_thread = threading.Thread(
        target=stream_alert_outbox,
        args=(spark, source, output),
        kwargs={"trigger": Trigger(interval_seconds=1)},
    )

    def wait_for_alerts(expected_count):
        deadline = time.monotonic() + 120
        while outbox_table(spark, output, "alerts").read().count() != expected_count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    stream_thread.start()
    try:
        wait_for_alerts(1)
        add_file(
            source,
            "api_requests",
            [(1, "alert", START, None), (2, "alert", START, None)],
        )
        wait_for_alerts(2)
        spark.streams.active[0].processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


@pytest.mark.parametrize("queue", ["vitals", "training"])
def test_late_message_predating_consumer_start_advances_offset(spark, tmp_path, queue):
    source = make_source(tmp_path)
    for seq, queue_name, day in [(1, "vitals", 3), (2, queue, 1), (3, "vitals", 3)]:
        message = (
            seq,
            seq,
            queue_name,
            None,
            datetime(2024, 1, day),
            vitals("ann", str(seq)),
        )
        add_file(source, "telemetry_messages", [message])
    events_df = stream_vitals_change_feed(
        spark, source, trigger=Trigger(files_per_batch=2)
    )
    assert collect_sorted_tuples(events_df) == [(3, "INSERT", "ann", "3", 150.0, 6.5)]


def test_stream_does_not_republish_alerts_from_batch_job(spark, tmp_path, output):
    source = make_source(tmp_path / "source", api_requests=[(1, "alert", START, None)])
    alert_publish(spark, source, output)
    add_file(source, "api_requests", [(2, "alert", START, None)])
    assert collect_sorted_tuples(
        stream_alert_outbox(spark, source, output), "request_id"
    ) == [(1,), (2,)]


def test_responses_and_headlines_are_appended_once_despite_duplicates_and_failure(
    spark, tmp_path, output
):
    requests = [(1, "analyze", START, "{}"), (2, "analyze", START, "{")]
    headline = "A profit surge at the mill"
    source = make_source(
        tmp_path / "source",
        api_requests=requests,
        news_pages=[(1, "/Amazon", START, page(headline))],
    )
    with stop_at_write("scored_headlines"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        stream_headline_reports(spark, source, output, url_template="/{company}")
    add_file(source, "api_requests", requests)
    responses_df = stream_headline_reports(
        spark, source, output, url_template="/{company}"
    )
    assert collect_sorted_tuples(
        responses_df, "request_id", "status_code", "headline_count"
    ) == [(1, 200, 1), (2, 500, None)]
    assert stored(spark, output, "scored_headlines") == [
        (1, 1, "Amazon", headline, 2.0)
    ]
    assert stored(spark, output, "refused_requests", "request_id", "error") == [
        (2, "malformed")
    ]


def test_stream_compacts_sink_table(spark, tmp_path, output):
    source = make_source(tmp_path / "source")
    for request_id in range(5):
        add_file(
            source,
            "api_requests",
            [(request_id, "ticket", START, "{}"), (0, "ticket", START, "{}")],
        )
    assert (
        stream_ticket_intake(
            spark, source, output, trigger=Trigger(files_per_batch=1, max_commits=3)
        ).count()
        == 5
    )
    assert len(Table.open(spark, f"{output}/tickets").commits()) < 3


def test_lookup_prunes_buckets_and_picks_up_new_files(spark, tmp_path, output, capsys):
    source = make_source(
        tmp_path / "source",
        ticket_messages=[(message_id, START, "old") for message_id in range(100)],
    )
    lookup = Lookup(spark, source, "ticket_messages", output, ["message_id"])
    keys_df = spark.range(99, 101).toDF("message_id")
    lookup.rows_for(keys_df).explain("formatted")
    assert re.search(r"PartitionFilters: .*part#\w+ (=|IN)", capsys.readouterr().out)
    add_file(source, "ticket_messages", [(100, START, "new")])
    assert collect_sorted_tuples(lookup.rows_for(keys_df), "message_id", "body") == [
        (99, "old"),
        (100, "new"),
    ]
