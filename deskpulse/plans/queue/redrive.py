"""Identify valid tickets in the dead-letter queue and redrive them before they expire."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ids import stable_uuid
from deskpulse.functions.times import at, seconds
from deskpulse.operators.rows import null_if_rejected, with_error, with_json
from deskpulse.plans.queue.lifecycle import (
    DEAD_RETENTION_SECONDS,
    DEFAULT_AS_OF,
    compute_message_states,
)
from deskpulse.plans.queue.receives import DEAD
from deskpulse.plans.tickets.intake import (
    portal_error,
    extract_portal_fields,
    ticket_table,
)
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

VALID = "valid"
# Route for tickets recovered from dead letters. Their request_id is the original message ID.
REDRIVE = "redrive"


def get_unexpired_dead_letters(
    messages: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return dead letters unexpired at ``as_of``, with a ``diagnosis`` and, if valid, the parsed ticket fields."""
    unexpired = messages.filter(
        F.col("sent_at") > at(as_of) - seconds(DEAD_RETENTION_SECONDS)
    )
    states = compute_message_states(unexpired, attempts, keep_body=F.lit(True))
    dead_letters, body = with_json(states.filter(F.col("state") == DEAD), "body")
    return with_error(dead_letters, portal_error(body)).select(
        "message_id",
        "sent_at",
        F.col("decided_at").alias("dead_at"),
        "expires_at",
        F.coalesce("error", F.lit(VALID)).alias("diagnosis"),
        *null_if_rejected(**extract_portal_fields(body)),
    )


def dead_letter_review(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List unexpired dead letters and classify each as invalid or eligible for redrive.

    ``diagnosis`` is the result of portal validation on the body: ``malformed``, ``missing_field`` or ``valid``.
    """
    messages = read_table(spark, source, "ticket_messages")
    attempts = read_table(spark, source, "delivery_attempts")
    return get_unexpired_dead_letters(messages, attempts, as_of).drop("sent_at")


def dead_letter_redrive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Idempotently insert valid, unexpired dead letters into the ticket table. Return all tickets redriven so far."""
    messages = read_table(spark, source, "ticket_messages")
    attempts = read_table(spark, source, "delivery_attempts")
    tickets = ticket_table(spark, output or create_scratch_folder(spark))
    tickets.insert_new(
        get_unexpired_dead_letters(messages, attempts, as_of)
        .filter(F.col("diagnosis") == VALID)
        .withColumnsRenamed({"message_id": "request_id", "sent_at": "received_at"})
        .withColumns(
            {"route": F.lit(REDRIVE), "ticket_id": stable_uuid(REDRIVE, "request_id")}
        )
        .withColumns(dict.fromkeys(["issue_description", "status"], F.lit(None)))
    )
    return (
        tickets.read()
        .filter(F.col("route") == REDRIVE)
        .drop("route", "issue_description", "status")
    )
