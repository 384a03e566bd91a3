"""Trains a single forest model for all athletes on historical readings and uses it to score readings.

Only new readings are scored. Corrections and redeliveries never trigger an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.models.forest import (
    SAMPLE_SIZE,
    TREES,
    Forest,
    ForestStore,
    calibrate,
    fit_forest,
    score_rows,
)
from deskpulse.operators.envelopes import RECORD_KEYS
from deskpulse.operators.keyed import get_earliest_and_latest, get_first_inserts
from deskpulse.operators.rows import accepted, refused
from deskpulse.plans.anomaly.alerts import with_alerts
from deskpulse.plans.telemetry.changes import (
    INSERT,
    SKIPPED_SCHEMA,
    extract_change_features,
    parse_change_records,
)
from deskpulse.plans.telemetry.history import (
    READING_KEYS,
    READING_VALUES,
    vitals_table,
    get_valid_vitals,
)
from deskpulse.plans.telemetry.intake import (
    VITALS,
    validate_deliveries,
    quarantine_table,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import SCHEMAS, read_table
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

SCORED_READING_SCHEMA = "athlete_id string, reading_ts string, seq bigint, hr double, pace double, score double"


def forest_store(
    spark: SparkSession, output: str, model: str | None = None
) -> ForestStore:
    """Return the versioned model store at the path ``model``, which defaults to ``<output>/forest``."""
    return ForestStore(spark, model or f"{output}/forest", READING_VALUES)


def alert_log(spark: SparkSession, output: str) -> Table:
    """Return the table with one alert per anomalous reading, including the model version that triggered it."""
    schema = f"{SCORED_READING_SCHEMA}, alert_text string, model_version int"
    return Table(spark, f"{output}/reading_alerts", schema, keys=READING_KEYS)


def insert_alert_log(spark: SparkSession, output: str) -> Table:
    """Return the table with one alert per anomalous change feed insert."""
    schema = f"envelope_id bigint, pos int, {SCHEMAS['vitals_history']}, score double, alert_text string"
    return Table(spark, f"{output}/insert_alerts", schema, RECORD_KEYS)


def unscored_inserts(spark: SparkSession, output: str) -> Table:
    """Return the table of change feed inserts that lack valid features, with the rejection reason."""
    return Table(spark, f"{output}/unscored_inserts", SKIPPED_SCHEMA, RECORD_KEYS)


def train_forest(
    readings_df: DataFrame,
    trees: int = TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> Forest:
    """Train a forest on unscaled heart rate and pace, calibrated to a 1% alert rate on ``readings_df``."""
    return calibrate(
        fit_forest(readings_df, READING_VALUES, READING_KEYS, trees, sample_size, seed),
        readings_df,
    )


def load_or_train_forest(model_store: ForestStore, history_df: DataFrame) -> Forest:
    """Load the latest saved forest, first training one on ``history_df`` and saving it if none exists."""
    if model_store.load() is None:
        model_store.save(train_forest(history_df))
    return model_store.load()


def new_readings(history_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return the earliest write for each key that is not in ``history_df``."""
    return get_first_inserts(
        history_df,
        writes_df.select(*READING_KEYS, "seq", "sent_at", *READING_VALUES),
        READING_KEYS,
        ["seq"],
    )


def score_readings(readings_df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, ``alert``, ``alert_text`` and ``model_version``."""
    return with_alerts(score_rows(readings_df, forest)).withColumn(
        "model_version", F.lit(forest.version)
    )


def score_inserts(batches_df: DataFrame, forest: Forest) -> DataFrame:
    """Return each insert in the change feed batches with either its score or its ``error``."""
    inserts_df = parse_change_records(batches_df).filter(F.col("event_name") == INSERT)
    return score_readings(
        extract_change_features(inserts_df).drop("feature_line"), forest
    )


def anomaly_forest_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trees: int = TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Train a forest on historical readings and save it as the latest version in ``forest``.

    Training is deterministic for a given seed and set of readings, regardless of row order. Returns the tree nodes.
    """
    model_store = forest_store(spark, output or create_scratch_folder(spark))
    model_store.save(
        train_forest(
            read_table(spark, source, "vitals_history"), trees, sample_size, seed
        )
    )
    return model_store.nodes()


def anomaly_forest_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Calibrate the saved forest on historical readings, save the calibration and write scores to ``scored_history``.

    Trains a forest first if none is saved. Readings without finite features are not scored.
    """
    output = output or create_scratch_folder(spark)
    history_df = read_table(spark, source, "vitals_history")
    model_store = forest_store(spark, output, model)
    saved_forest = model_store.load()
    forest = (
        calibrate(saved_forest, history_df)
        if saved_forest
        else train_forest(history_df)
    )
    if saved_forest is None or forest.raw_threshold != saved_forest.raw_threshold:
        model_store.save(forest)
    scores_table = Table(
        spark,
        f"{output}/scored_history",
        f"{SCHEMAS['vitals_history']}, score double, alert boolean",
    )
    scores_table.replace(score_readings(history_df, forest))
    return scores_table.read()


def anomaly_scout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score the inserts in the logged change feed and return their scores.

    Writes alerts to ``insert_alerts`` and inserts without valid features to ``unscored_inserts``.
    """
    output = output or create_scratch_folder(spark)
    forest = load_or_train_forest(
        forest_store(spark, output, model), read_table(spark, source, "vitals_history")
    )
    scored_df = materialize(
        score_inserts(read_table(spark, source, "record_batches"), forest)
    )
    run_concurrently(
        spark,
        lambda: insert_alert_log(spark, output).insert_new(scored_df.filter("alert")),
        lambda: unscored_inserts(spark, output).insert_new(refused(scored_df)),
    )
    return accepted(scored_df).select(
        *RECORD_KEYS, *READING_VALUES, "score", "alert", "alert_text"
    )


def vitals_anomaly_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Validate and store vitals deliveries, score each new reading once and log the alerts. Returns all scores.

    Writes to ``vitals``, ``refused_deliveries``, ``reading_scores`` and ``reading_alerts``.
    """
    output = output or create_scratch_folder(spark)
    history_df = read_table(spark, source, "vitals_history")
    deliveries_df = validate_deliveries(
        read_table(spark, source, "telemetry_messages"), VITALS
    )
    history_table = vitals_table(spark, source, output)
    quarantine = quarantine_table(spark, output)
    scores_table = Table(
        spark,
        f"{output}/reading_scores",
        f"{SCORED_READING_SCHEMA}, model_version int",
        keys=READING_KEYS,
    )

    def validate_and_merge() -> DataFrame:
        validated_df = materialize(deliveries_df)
        quarantine.insert_new(refused(validated_df))
        writes_df = (
            accepted(validated_df)
            .select(*history_df.columns, "seq")
            .unionByName(history_df, allowMissingColumns=True)
        )
        return materialize(get_earliest_and_latest(writes_df, READING_KEYS, "seq"))

    def detect_anomalies() -> None:
        new_df = merged_df.select(*READING_KEYS, "earliest.*").filter(
            F.isnotnull("seq")
        )
        scores_table.insert_new(score_readings(new_df, forest))
        alert_log(spark, output).insert_new(
            with_alerts(scores_table.read()).filter("alert")
        )

    def write_history() -> None:
        latest_df = merged_df.select(*READING_KEYS, "latest.*")
        if history_table.is_written():
            history_table.upsert(latest_df.filter(F.isnotnull("seq")))
        else:
            history_table.replace(latest_df)

    merged_df, forest = run_concurrently(
        spark,
        validate_and_merge,
        lambda: load_or_train_forest(forest_store(spark, output, model), history_df),
    )
    run_concurrently(spark, detect_anomalies, write_history)
    return with_alerts(scores_table.read()).drop("alert_text", "model_version")


def athlete_alert_digest(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Summarize new readings for coaches, with the anomaly count and highest-scoring reading per athlete and day.

    Days are based on ``sent_at``. Uses the forest saved in ``model``, or trains one on historical readings.
    """
    history_df = read_table(spark, source, "vitals_history")
    forest = (
        load_or_train_forest(ForestStore(spark, model, READING_VALUES), history_df)
        if model
        else train_forest(history_df)
    )
    return (
        score_readings(
            new_readings(
                history_df,
                get_valid_vitals(read_table(spark, source, "telemetry_messages")),
            ),
            forest,
        )
        .groupBy("athlete_id", F.to_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("alert").alias("alerts"),
            F.max("score").alias("max_score"),
            F.min_by("reading_ts", F.struct(-F.col("score"), "seq")).alias(
                "worst_reading_ts"
            ),
        )
    )
