"""Dead-letter policy for the ticket queue.

A message is delivered if any of its first ``max_receives`` receives succeeds, and dead-lettered once they all fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.keyed import top_n_per_key
from deskpulse.sources.tables import read_table

MAX_RECEIVES = 3
DELIVERED = "delivered"
DEAD = "dead"
PENDING = "pending"


def get_first_receives(
    attempts: DataFrame, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Return each message's first ``max_receives`` distinct receives; later ones cannot affect its state.

    Receives are ordered by ``seq`` because timestamps are unreliable.
    """
    return top_n_per_key(attempts.distinct(), ["message_id"], ["seq"], max_receives)


def resolve_delivery_state(
    receives: DataFrame, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Return each message's ``state`` and the rank, sequence number and timestamp of the receive that determined it.

    Expects the output of `get_first_receives`. A timed-out receive (null ``succeeded``) counts as a failure.
    """
    terminal_rank = F.when(
        F.col("succeeded") | (F.col("rank") == max_receives), F.col("rank")
    )
    state = (
        F.when(F.bool_or("succeeded"), DELIVERED)
        .when(F.count("*") == max_receives, DEAD)
        .otherwise(PENDING)
    )
    return receives.groupBy("message_id").agg(
        state.alias("state"),
        F.min(terminal_rank).alias("decided_rank"),
        F.min_by("seq", terminal_rank).alias("decided_seq"),
        F.min_by("attempted_at", terminal_rank).alias("decided_at"),
    )


def dead_letter_route(
    spark: SparkSession, source: str, *, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Classify each message as delivered, dead or pending using only the receive log.

    Returns one row per message. ``extra_receives`` counts receives after the message reached a terminal state, which
    indicate a faulty consumer.
    """
    attempts = read_table(spark, source, "delivery_attempts")
    receive_counts = (
        attempts.distinct().groupBy("message_id").agg(F.count("*").alias("receives"))
    )
    extra_receives = F.coalesce(F.col("receives") - F.col("decided_rank"), F.lit(0))
    return (
        resolve_delivery_state(get_first_receives(attempts, max_receives), max_receives)
        .join(receive_counts, "message_id")
        .select(
            "message_id",
            "state",
            "receives",
            extra_receives.alias("extra_receives"),
            "decided_at",
        )
    )
