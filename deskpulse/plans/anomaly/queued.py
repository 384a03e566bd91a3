"""End-to-end pipeline for readings in queue batches: validation, history upserts, deduplication, scoring and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators.envelopes import RECORD_KEYS
from deskpulse.operators.joins import semi_join
from deskpulse.operators.keyed import get_first_inserts
from deskpulse.operators.rows import accepted, refused
from deskpulse.plans.anomaly.alerts import with_alerts
from deskpulse.plans.anomaly.detection import (
    load_or_train_forest,
    forest_store,
    score_readings,
)
from deskpulse.plans.telemetry.history import (
    READING_KEYS,
    READING_VALUES,
    READING_WEEK_PARTITION,
    batched_vitals_table,
)
from deskpulse.plans.telemetry.intake import VITALS, validate_batches, refused_records
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

_SCORED_SCHEMA = """
    athlete_id string, reading_ts string, envelope_id bigint, pos int, hr double, pace double, score double,
    model_version int
"""


class QueuedVitalsTables:
    """Manages ``vitals_from_batches``, ``queued_scores``, ``queued_alerts`` and ``refused_records`` in ``output``.

    Batch and streaming jobs can alternate writes to these tables, provided batches arrive in ``envelope_id`` order.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str, model: str | None
    ):
        def build_readings_table(name: str, schema: str) -> Table:
            return Table(
                spark,
                f"{output}/{name}",
                schema,
                READING_KEYS,
                partition=READING_WEEK_PARTITION,
            )

        self.history = batched_vitals_table(spark, source, output)
        self.refusals = refused_records(spark, output)
        self.scores = build_readings_table("queued_scores", _SCORED_SCHEMA)
        self.alerts = build_readings_table(
            "queued_alerts", f"{_SCORED_SCHEMA}, alert_text string"
        )
        self._forests = forest_store(spark, output, model)
        load_or_train_forest(self._forests, read_table(spark, source, "vitals_history"))

    def load(self, batches_df: DataFrame, label: str = "") -> None:
        """Upsert the readings in ``batches_df`` and score the first write of each new key with the latest forest."""
        validated_df = materialize(validate_batches(batches_df, VITALS))
        writes_df = accepted(validated_df).select(
            *READING_KEYS, *RECORD_KEYS, *READING_VALUES
        )
        existing_df = semi_join(
            self.history.read(around=writes_df), writes_df, READING_KEYS
        )
        new_df = get_first_inserts(existing_df, writes_df, READING_KEYS, RECORD_KEYS)
        scored_df = materialize(score_readings(new_df, self._forests.load()))
        run_concurrently(
            batches_df.sparkSession,
            lambda: self.scores.insert_new(scored_df, label),
            lambda: self.alerts.insert_new(scored_df.filter("alert"), label),
            lambda: self.refusals.upsert(refused(validated_df), label),
        )
        # Upsert the history last: if a load fails before writing its alerts, the retry still sees its readings as new.
        self.history.upsert(writes_df, label)

    def scored_readings(self) -> DataFrame:
        """Return each new key's first write and score, joined with its current values in the history table."""
        current_df = self.history.read().selectExpr(
            *READING_KEYS, "hr AS stored_hr", "pace AS stored_pace"
        )
        joined_df = self.scores.read().join(current_df, READING_KEYS)
        return with_alerts(
            joined_df.select(
                *READING_KEYS,
                *RECORD_KEYS,
                *READING_VALUES,
                "stored_hr",
                "stored_pace",
                "score",
            )
        )


def queued_vitals_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Bulk load stored queue batches of vitals and log each anomalous new reading in ``queued_alerts``.

    Writes to the same tables as the streaming job. Returns each new key's first write with its score and stored values.
    """
    tables = QueuedVitalsTables(
        spark, source, output or create_scratch_folder(spark), model
    )
    tables.load(read_table(spark, source, "record_batches"))
    return tables.scored_readings()
