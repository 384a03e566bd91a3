"""Builds alerts and publishes them to an outbox, one table per topic, for delivery by a notifier."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ids import stable_uuid
from deskpulse.functions.payloads import parse_failure_reason
from deskpulse.operators.ordered import sessionize
from deskpulse.operators.rows import accepted, null_if_rejected, with_error
from deskpulse.plans.gateway.requests import (
    ALERT,
    filter_by_routes,
    deduplicate_requests,
    parse_requests,
    refused_requests,
    status_code,
    store_requests,
)
from deskpulse.sinks.partitions import week_partition_expr
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

DEFAULT_TOPIC = "alerts"

# Defaults for fields missing from the request, and the maximum subject length that notifiers accept.
DEFAULT_SUBJECT = "Automated System Alert"
DEFAULT_MESSAGE = "A new critical event occurred in your serverless pipeline."
MAX_SUBJECT_LENGTH = 100

_SCHEMA = """
    request_id bigint, received_at timestamp_ntz, topic string, subject string, message string, message_id string
"""


def topic_folder(topic: str) -> str:
    """Return the directory name for ``topic``, URL-encoding any special characters."""
    return f"topic-{quote(topic, safe='')}"


def outbox_table(spark: SparkSession, output: str, topic: str) -> Table:
    """Return the append-only table of alerts published to ``topic``."""
    path = f"{output}/outbox/{topic_folder(topic)}"
    return Table(
        spark,
        path,
        _SCHEMA,
        keys=["request_id"],
        partition=week_partition_expr("received_at"),
    )


def compose_alerts(requests: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Return each alert request, including duplicates, with its alert or ``error``. A null body uses the defaults."""
    parsed_df, body = parse_requests(requests, [ALERT], F.coalesce("body", F.lit("{}")))
    subject = body["subject"]
    has_valid_subject = subject.is_string() | subject.is_absent()
    error = F.when(body.is_absent(), parse_failure_reason("body")).when(
        ~has_valid_subject, "bad_subject"
    )
    alert_cols = null_if_rejected(
        topic=F.lit(topic),
        subject=F.substring(subject.text(DEFAULT_SUBJECT), 1, MAX_SUBJECT_LENGTH),
        message=body["message"].text(DEFAULT_MESSAGE),
        message_id=stable_uuid(f"alert:{topic}", "request_id"),
    )
    return with_error(parsed_df, error).select(
        "request_id", "route", "received_at", "error", "body", *alert_cols
    )


def alert_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish every alert request that is not already in the topic's outbox.

    Requests with a non-string subject are rejected. Writes to ``outbox/topic-<topic>`` and ``refused_requests``.
    Returns the outcome of each request.
    """
    output = output or create_scratch_folder(spark)
    outbox = outbox_table(spark, output, topic)
    store_requests(
        compose_alerts(read_table(spark, source, "api_requests"), topic),
        output,
        outbox.insert_new,
    )
    rejected_df = filter_by_routes(refused_requests(spark, output).read(), [ALERT])
    outcomes_df = outbox.read().unionByName(rejected_df, allowMissingColumns=True)
    return outcomes_df.select(
        "request_id", status_code(), "topic", "subject", "message", "message_id"
    )


def alert_bursts(
    spark: SparkSession, source: str, *, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize alerts into incidents by subject, allowing up to ``gap_seconds`` between consecutive alerts.

    Returns one row per incident, including single-alert incidents, with its time span, alert count and first request.
    """
    alerts_df = accepted(compose_alerts(read_table(spark, source, "api_requests")))
    aggregations = {
        "alerts": (F.count("*"), F.sum),
        "first_request_id": (F.min("request_id"), F.min),
    }
    return sessionize(
        deduplicate_requests(alerts_df),
        ["subject"],
        "received_at",
        gap_seconds,
        aggregations,
    )
