"""Streaming anomaly alerts for incoming readings.

Each micro-batch is scored with the latest saved forest, so a version published by any job is used without a restart.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import EPOCH, time_bucket
from deskpulse.models.forest import SAMPLE_SIZE
from deskpulse.operators.joins import semi_join
from deskpulse.operators.keyed import top_n_per_key
from deskpulse.operators.rows import accepted, create_literal_df, refused
from deskpulse.plans.anomaly.alerts import with_alerts
from deskpulse.plans.anomaly.detection import (
    SCORED_READING_SCHEMA,
    alert_log,
    load_or_train_forest,
    forest_store,
    insert_alert_log,
    new_readings,
    score_inserts,
    score_readings,
    train_forest,
    unscored_inserts,
)
from deskpulse.plans.anomaly.queued import QueuedVitalsTables
from deskpulse.plans.telemetry.changes import CHANGES
from deskpulse.plans.telemetry.history import vitals_table
from deskpulse.plans.telemetry.intake import (
    VITALS,
    validate_deliveries,
    quarantine_table,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.streaming.runner import BatchHandler, Trigger, run_stream
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently


def stream_anomaly_scout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Consume the change feed and append an alert to ``insert_alerts`` for each anomalous insert."""
    output = output or create_scratch_folder(spark)
    model_store = forest_store(spark, output, model)
    alerts = insert_alert_log(spark, output)
    load_or_train_forest(model_store, read_table(spark, source, "vitals_history"))

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        scored_df = score_inserts(batch_df, model_store.load())
        flagged_df = materialize(
            scored_df.filter(F.col("alert") | F.isnotnull("error"))
        )
        run_concurrently(
            spark,
            lambda: alerts.append(accepted(flagged_df), label),
            lambda: unscored_inserts(spark, output).append(refused(flagged_df), label),
        )

    changes_df = trigger.follow(spark, source, "record_batches").filter(
        F.col("feed") == CHANGES
    )
    run_stream(changes_df, "anomaly_scout", output, write_alerts, trigger)
    return alerts.read()


def stream_vitals_anomaly_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert readings into ``vitals`` and append an alert to ``reading_alerts`` for each anomalous new reading.

    Files must arrive in ``seq`` order.
    """
    output = output or create_scratch_folder(spark)
    model_store = forest_store(spark, output, model)
    alerts = alert_log(spark, output)
    load_or_train_forest(model_store, read_table(spark, source, "vitals_history"))

    def write_alerts(readings_df: DataFrame, label: str) -> None:
        alerts.append(
            score_readings(readings_df, model_store.load()).filter("alert"), label
        )

    _stream_new_readings(spark, source, output, write_alerts, trigger)
    return alerts.read().drop("model_version")


def stream_queued_vitals_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Validate and store readings from incoming queue batches, and log anomalous new readings to ``queued_alerts``.

    Files must arrive in ``envelope_id`` order. Returns each new key's first write with its score and its stored values.
    """
    output = output or create_scratch_folder(spark)
    tables = QueuedVitalsTables(spark, source, output, model)
    record_batches_df = trigger.follow(spark, source, "record_batches").filter(
        F.col("feed") == VITALS
    )
    run_stream(
        record_batches_df,
        "queued_vitals",
        output,
        tables.load,
        trigger,
        [tables.history, tables.scores, tables.alerts],
    )
    return tables.scored_readings()


def stream_forest_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    refresh_days: int = 14,
    min_readings: int = SAMPLE_SIZE,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Run the alert stream, retraining the forest every ``refresh_days`` on the previous period's readings.

    Retraining is due once both a period and the previous one have ``min_readings``, so a few bad timestamps can neither
    trigger it early nor block it. The model switches right after the reading that reaches the threshold, even within a
    micro-batch, so a backfill produces the same scores as the live stream. Returns ``recent_scores``: each new reading
    with its score and ``model_version``.
    """
    output = output or create_scratch_folder(spark)
    model_store = forest_store(spark, output, model)
    alerts = alert_log(spark, output)
    schema = f"{SCORED_READING_SCHEMA}, sent_at timestamp_ntz, model_version int, period bigint"
    scores = Table(spark, f"{output}/recent_scores", schema, partition="period")
    load_or_train_forest(model_store, read_table(spark, source, "vitals_history"))
    seq_col = F.col("seq")
    period_length = timedelta(days=refresh_days)

    def score_and_write(readings_df: DataFrame, label: str) -> None:
        scored_df = materialize(score_readings(readings_df, model_store.load()))
        run_concurrently(
            spark,
            lambda: alerts.append(scored_df.filter("alert"), label),
            lambda: scores.append(scored_df, label),
        )

    def format_version(period: int) -> str:
        return f"from-{EPOCH + period * period_length:%Y-%m-%d}"

    def score_and_retrain(readings_df: DataFrame, label: str) -> None:
        period_col = time_bucket(F.col("sent_at"), int(period_length.total_seconds()))
        unscored_df = readings_df = materialize(
            readings_df.withColumn("period", period_col)
        )
        min_seq_by_period = dict(
            readings_df.groupBy("period").agg(F.min("seq")).collect()
        )
        # Include periods whose forest was saved by an earlier attempt at this batch, so a replay splits it identically.
        pending_periods = [
            period
            for period in {
                batch_period + offset
                for batch_period in min_seq_by_period
                for offset in (0, 1)
            }
            if not model_store.table.is_written(format_version(period))
            or scores.is_written(f"{label}-{format_version(period)}")
        ]
        required_periods_df = create_literal_df(
            spark,
            ((period - offset,) for period in pending_periods for offset in (0, 1)),
            "period bigint",
        )
        previous_df = scores.read(around=required_periods_df).filter(
            seq_col < min(min_seq_by_period.values(), default=0)
        )
        combined_df = previous_df.select(*readings_df.columns).union(readings_df)
        for cutoff_seq, period in _find_due_retraining_periods(
            combined_df, pending_periods, max(min_readings, 1)
        ):
            score_and_write(
                unscored_df.filter(seq_col <= cutoff_seq),
                f"{label}-{format_version(period)}",
            )
            model_store.save(
                train_forest(
                    combined_df.filter(
                        (seq_col <= cutoff_seq) & (F.col("period") == period - 1)
                    )
                ),
                format_version(period),
            )
            unscored_df = readings_df.filter(seq_col > cutoff_seq)
        score_and_write(unscored_df, label)

    _stream_new_readings(spark, source, output, score_and_retrain, trigger, scores)
    return with_alerts(scores.read().drop("period"))


def _find_due_retraining_periods(
    readings_df: DataFrame, periods: list[int], min_readings: int
) -> list[tuple[int, int]]:
    """Return sorted ``(seq, period)`` pairs marking when a period and the previous one both reach ``min_readings``."""

    def get_threshold_seqs(target_periods: list[int]) -> dict[int, int]:
        ranked_df = top_n_per_key(
            readings_df.filter(F.col("period").isin(target_periods)),
            ["period"],
            ["seq"],
            min_readings,
        )
        return dict(
            ranked_df.filter(F.col("rank") == min_readings)
            .select("period", "seq")
            .collect()
        )

    current_seqs = get_threshold_seqs(periods)
    previous_seqs = get_threshold_seqs([period - 1 for period in current_seqs])
    return sorted(
        (max(current_seqs[period + 1], seq), period + 1)
        for period, seq in previous_seqs.items()
    )


def _stream_new_readings(
    spark: SparkSession,
    source: str,
    output: str,
    handler: BatchHandler,
    trigger: Trigger,
    *compact: Table,
) -> None:
    history = vitals_table(spark, source, output)
    quarantine = quarantine_table(spark, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        validated_df = materialize(validate_deliveries(batch_df, VITALS))
        updates_df = accepted(validated_df)
        new_df = new_readings(
            semi_join(history.read(around=updates_df), updates_df, history.keys),
            updates_df,
        )
        run_concurrently(
            spark,
            lambda: handler(new_df, label),
            lambda: quarantine.upsert(refused(validated_df), label),
        )
        # Upsert last, so a batch replayed before its alerts are written still treats its readings as new.
        history.upsert(updates_df, label)

    messages_df = trigger.follow(spark, source, "telemetry_messages").filter(
        F.col("queue_name") == VITALS
    )
    run_stream(
        messages_df,
        "anomaly_alerts",
        output,
        process_batch,
        trigger,
        [history, *compact],
    )
