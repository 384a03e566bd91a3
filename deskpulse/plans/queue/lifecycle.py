"""Compute the lifecycle state of each message sent to the ticket queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import at, seconds
from deskpulse.plans.queue.receives import (
    DEAD,
    PENDING,
    resolve_delivery_state,
    get_first_receives,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

# Queue limits: 256 KiB per message, with retention of one day in the main queue and 14 days in the dead-letter queue.
MAX_BODY_BYTES = 262_144
MAIN_RETENTION_SECONDS = 86_400
DEAD_RETENTION_SECONDS = 1_209_600

REFUSED = "refused"
DEFAULT_AS_OF = datetime(2024, 1, 31)

_MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp_ntz, body string"
_RETAINED_MESSAGE_SCHEMA = f"{_MESSAGE_SCHEMA}, expires_at timestamp_ntz"


def main_queue_expiry() -> Column:
    """Return the expiry time of a pending message."""
    return F.col("sent_at") + seconds(MAIN_RETENTION_SECONDS)


def dead_letter_expiry() -> Column:
    """Return the expiry time of a dead-lettered message, measured from ``sent_at`` rather than its last failure."""
    return F.col("sent_at") + seconds(DEAD_RETENTION_SECONDS)


def compute_message_states(
    messages: DataFrame, attempts: DataFrame, keep_body: Column | None = None
) -> DataFrame:
    """Return one row per message with ``body_bytes``, ``state``, ``decided_at`` and ``expires_at``.

    Bodies make up most of the data, so ``body`` is included in the shuffle only where ``keep_body`` is true.
    """
    sized_df = messages.withColumn(
        "body_bytes", F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    )
    sized_df = (
        sized_df.drop("body")
        if keep_body is None
        else sized_df.withColumn("body", F.when(keep_body, F.col("body")))
    )
    delivery_states = resolve_delivery_state(get_first_receives(attempts)).select(
        "message_id", "state", "decided_at"
    )
    within_size_limit = F.col("body_bytes") <= MAX_BODY_BYTES
    state = F.col("state")
    expires_at = F.when(state == PENDING, main_queue_expiry()).when(
        state == DEAD, dead_letter_expiry()
    )
    return (
        sized_df.dropDuplicates(["message_id"])
        .join(delivery_states, "message_id", "left")
        .withColumn(
            "state",
            F.when(within_size_limit, F.coalesce(state, F.lit(PENDING))).otherwise(
                REFUSED
            ),
        )
        .withColumn("decided_at", F.when(within_size_limit, F.col("decided_at")))
        .withColumn("expires_at", expires_at)
    )


def ticket_queue_lifecycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the size limit, dead-letter policy and retention periods to every ticket message.

    Overwrites ``oversize_messages``, ``main_queue`` and ``dead_letter_queue``. The two queue tables contain only
    messages that have not expired by ``as_of``. Returns each message's state.
    """
    output = output or create_scratch_folder(spark)
    keep_body = (dead_letter_expiry() > at(as_of)) | (
        F.col("body_bytes") > MAX_BODY_BYTES
    )
    states = compute_message_states(
        read_table(spark, source, "ticket_messages"),
        read_table(spark, source, "delivery_attempts"),
        keep_body,
    )
    state = F.col("state")
    unexpired = F.col("expires_at") > at(as_of)
    states = materialize(
        states.withColumns(
            {
                "expired": F.coalesce(~unexpired, F.lit(False)),
                "body": F.when(unexpired | (state == REFUSED), F.col("body")),
            }
        )
    )
    oversize_table = Table(
        spark, f"{output}/oversize_messages", f"{_MESSAGE_SCHEMA}, body_bytes bigint"
    )
    main_queue_table = Table(spark, f"{output}/main_queue", _RETAINED_MESSAGE_SCHEMA)
    dlq_table = Table(
        spark,
        f"{output}/dead_letter_queue",
        f"{_RETAINED_MESSAGE_SCHEMA}, decided_at timestamp_ntz",
    )
    run_concurrently(
        spark,
        lambda: oversize_table.replace(states.filter(state == REFUSED)),
        lambda: main_queue_table.replace(states.filter((state == PENDING) & unexpired)),
        lambda: dlq_table.replace(states.filter((state == DEAD) & unexpired)),
    )
    return states.drop("body")
