"""Streaming dead-letter routing based on the delivery attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.joins import semi_join
from deskpulse.plans.queue.lifecycle import dead_letter_expiry
from deskpulse.plans.queue.receives import (
    DEAD,
    MAX_RECEIVES,
    resolve_delivery_state,
    get_first_receives,
)
from deskpulse.sinks.partitions import bucket_by_hash, rebalance_by_partition
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import SCHEMAS, read_table
from deskpulse.streaming.lookups import Lookup
from deskpulse.streaming.runner import Trigger, run_stream
from deskpulse.workspace import materialize, create_scratch_folder

_SCHEMA = """
    message_id bigint, dead_seq bigint, dead_at timestamp_ntz, sent_at timestamp_ntz, expires_at timestamp_ntz,
    body string
"""


def stream_dead_letter_route(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_receives: int = MAX_RECEIVES,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Route a message and its body to ``dead_letters`` as soon as its last allowed receive fails.

    Up to ``max_receives`` receives per message are stored in ``counted_receives``, so a duplicate receive in a later
    batch is not counted twice.
    """
    output = output or create_scratch_folder(spark)
    dead_letters = Table(spark, f"{output}/dead_letters", _SCHEMA, keys=["message_id"])
    counted_receives = Table(
        spark, f"{output}/counted_receives", SCHEMAS["delivery_attempts"]
    )
    counted_receives = bucket_by_hash(
        counted_receives,
        ["message_id"],
        expected=read_table(spark, source, "delivery_attempts"),
    )
    message_lookup = Lookup(
        spark,
        source,
        "ticket_messages",
        f"{output}/lookups/dead_letters",
        ["message_id"],
    )

    def route_dead_letters(attempts_df: DataFrame, label: str) -> None:
        previous_df = semi_join(
            counted_receives.read(around=attempts_df), attempts_df, ["message_id"]
        )
        combined_df = attempts_df.withColumn("known", F.lit(False)).unionByName(
            previous_df.withColumn("known", F.lit(True))
        )
        deduplicated_df = combined_df.groupBy(*attempts_df.columns).agg(
            F.bool_or("known").alias("known")
        )
        receives_df = materialize(get_first_receives(deduplicated_df, max_receives))
        new_df = receives_df.filter(~F.col("known"))
        final_receives_df = new_df.filter(F.col("rank") == max_receives)
        dead_letters_df = resolve_delivery_state(
            semi_join(receives_df, final_receives_df, ["message_id"]), max_receives
        ).filter(F.col("state") == DEAD)
        messages_df = message_lookup.rows_for(final_receives_df)
        dead_letters.append(
            dead_letters_df.join(
                messages_df.dropDuplicates(["message_id"]), "message_id", "left"
            )
            .withColumnsRenamed({"decided_seq": "dead_seq", "decided_at": "dead_at"})
            .withColumn("expires_at", dead_letter_expiry()),
            label,
        )
        # Append last, so a batch replayed before its dead letters are written sees the same previous receives.
        counted_receives.append(rebalance_by_partition(new_df, counted_receives), label)

    run_stream(
        trigger.follow(spark, source, "delivery_attempts"),
        "dead_letters",
        output,
        route_dead_letters,
        trigger,
        [counted_receives],
    )
    return dead_letters.read()
