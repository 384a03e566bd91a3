"""Athlete reports for coaches. Unless noted otherwise, jobs use the stored readings merged with all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.numbers import is_finite, approx_percentiles
from deskpulse.functions.times import epoch_micros
from deskpulse.models.kmeans import fit_kmeans
from deskpulse.operators.clipping import sigma_clip
from deskpulse.operators.joins import asof_join
from deskpulse.operators.keyed import top_n_per_key
from deskpulse.operators.ordered import (
    with_trailing_aggregates,
    quantile_slices,
    sessionize,
)
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.telemetry.history import (
    READING_KEYS,
    READING_VALUES,
    merge_training,
    merge_vitals,
    with_reading_time,
    with_training_time,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize_if_needed, create_scratch_folder

_ZONES_SCHEMA = (
    "zone int, centre_hr double, centre_pace double, scale_hr double, scale_pace double"
)


def sessionize_workouts(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each athlete's timestamped readings into sessions, splitting on gaps longer than ``gap_seconds``."""
    aggregations = {
        "readings": (F.count("*"), F.sum),
        "hr_sum": (F.sum("hr"), F.sum),
        "max_hr": (F.max("hr"), F.max),
        "pace_sum": (F.sum("pace"), F.sum),
    }
    mean_hr, mean_pace = (
        (F.col(f"{name}_sum") / F.col("readings")).alias(f"mean_{name}")
        for name in READING_VALUES
    )
    sessions = sessionize(
        readings, ["athlete_id"], "reading_time", gap_seconds, aggregations
    )
    return sessions.select(
        "athlete_id", "started_at", "ended_at", "readings", mean_hr, "max_hr", mean_pace
    )


def compute_rolling_deviation(readings: DataFrame, baseline_size: int) -> DataFrame:
    """Compare each timestamped heart rate with the mean of the athlete's previous ``baseline_size`` readings."""
    readings = materialize_if_needed(readings)
    readings_with_baseline = with_trailing_aggregates(
        readings,
        keys=["athlete_id"],
        slice_by=quantile_slices(readings, epoch_micros(F.col("reading_time"))),
        order=["reading_time", "reading_ts"],
        count=baseline_size,
        baseline_count=F.count("hr"),
        baseline_hr=F.avg("hr"),
    )
    deviation = (F.col("hr") - F.col("baseline_hr")).alias("deviation")
    return readings_with_baseline.select(
        *READING_KEYS,
        "hr",
        F.col("baseline_count").cast("int"),
        "baseline_hr",
        deviation,
    )


def athlete_daily_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate heart rate and pace by athlete and UTC reading date.

    Readings with unparseable timestamps are excluded. Outliers from sensor faults are included.
    """
    return (
        _load_timestamped_readings(spark, source)
        .filter(is_finite(*READING_VALUES))
        .groupBy("athlete_id", F.to_date("reading_time").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.min("hr").alias("min_hr"),
            F.max("hr").alias("max_hr"),
            F.avg("hr").alias("mean_hr"),
            F.avg("pace").alias("mean_pace"),
        )
    )


def athlete_recent_history(
    spark: SparkSession, source: str, *, count: int = 5
) -> DataFrame:
    """List each athlete's latest readings by the ``reading_ts`` key, which sorts lexicographically.

    Returns up to ``count`` rows per athlete, with ``recency`` 1 for the greatest key.
    """
    recent = top_n_per_key(
        _load_readings(spark, source), ["athlete_id"], [F.desc("reading_ts")], count
    )
    return recent.select(
        "athlete_id", F.col("rank").alias("recency"), "reading_ts", *READING_VALUES
    )


def workout_sessions(
    spark: SparkSession, source: str, *, gap_seconds: int = 1_800
) -> DataFrame:
    """Sessionize each athlete's readings into workouts, splitting on gaps longer than ``gap_seconds``.

    Returns one summary row per workout, including single-reading workouts. A workout can span midnight.
    """
    return sessionize_workouts(
        _load_timestamped_readings(spark, source).filter(is_finite(*READING_VALUES)),
        gap_seconds,
    )


def vitals_rolling_deviation(
    spark: SparkSession, source: str, *, baseline_size: int = 10
) -> DataFrame:
    """Compare each heart rate with a per-athlete rolling baseline, which the global forest model does not provide.

    Returns one row per timestamped reading. The baseline is the mean of the previous ``baseline_size`` readings,
    regardless of their age.
    """
    return compute_rolling_deviation(
        _load_timestamped_readings(spark, source).filter(is_finite("hr")), baseline_size
    )


def vitals_with_activity(
    spark: SparkSession, source: str, *, max_age_seconds: int = 7_200
) -> DataFrame:
    """Enrich each reading with the athlete's most recent training entry using an as-of join.

    Returns one row per reading. Training columns are null if there is no entry in the preceding ``max_age_seconds``.
    """
    readings = with_reading_time(_load_readings(spark, source)).drop("seq")
    entries = with_training_time(
        merge_training(read_table(spark, source, "telemetry_messages"))
    )
    joined = asof_join(
        readings,
        entries,
        ["athlete_id"],
        "reading_time",
        "training_time",
        "seq",
        max_age_seconds,
    )
    return joined.select(
        *READING_KEYS, *READING_VALUES, "training_ts", "activity", "status"
    )


def timestamp_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate readings caused by devices formatting the same timestamp differently.

    Returns one row per athlete and instant. ``values_differ`` distinguishes conflicts from harmless duplicates.
    """
    values = F.struct(*READING_VALUES)
    return (
        _load_timestamped_readings(spark, source)
        .groupBy("athlete_id", "reading_time")
        .agg(
            F.count("*").alias("spellings"),
            F.min("reading_ts").alias("first_spelling"),
            F.max("reading_ts").alias("last_spelling"),
            (F.min(values) != F.max(values)).alias("values_differ"),
        )
        .filter("spellings > 1")
    )


def approx_vitals_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each athlete's p50, p95 and p99 heart rate and median pace, with a rank error of at most 0.1%."""
    return (
        _load_readings(spark, source)
        .filter(is_finite(*READING_VALUES))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("readings"),
            *approx_percentiles("hr", [50, 95, 99], rank_error=0.001, name="hr_p{}"),
            *approx_percentiles("pace", [50], rank_error=0.001, name="pace_p{}"),
        )
    )


def vitals_robust_baseline(
    spark: SparkSession, source: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each athlete's baseline heart-rate range by sigma clipping until no outliers remain.

    An outlier is more than ``deviations`` standard deviations from the mean of the remaining readings.
    """
    return sigma_clip(
        _load_readings(spark, source).filter(is_finite("hr")),
        "athlete_id",
        "hr",
        deviations,
    ).toDF(
        "athlete_id",
        "readings",
        "kept",
        "rounds",
        "mean_hr",
        "stddev_hr",
        "min_hr",
        "max_hr",
    )


def athlete_pace_hr_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares regression of heart rate on pace per athlete, using stored readings only.

    The fit is a per-athlete effort baseline. It is null unless the athlete has at least two distinct paces.
    """
    hr_varies, pace_varies = (F.min(name) < F.max(name) for name in READING_VALUES)
    covariance = F.covar_pop("hr", "pace")
    slope = F.when(pace_varies, F.try_divide(covariance, F.var_pop("pace")))
    return (
        read_table(spark, source, "vitals_history")
        .filter(is_finite(*READING_VALUES))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("readings"),
            slope.alias("slope"),
            (F.avg("hr") - slope * F.avg("pace")).alias("intercept"),
            F.when(hr_varies, slope * F.try_divide(covariance, F.var_pop("hr"))).alias(
                "r_squared"
            ),
        )
    )


def vitals_effort_zones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zones: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the stored readings into effort zones with k-means, numbered by ascending heart rate.

    Writes the centroids and feature scales to ``effort_zones`` and returns one row per reading with finite values.
    Both features are scaled by their standard deviation so that neither dominates.
    """
    readings = read_table(spark, source, "vitals_history").filter(
        is_finite(*READING_VALUES)
    )
    model = fit_kmeans(readings, READING_VALUES, zones, seed)
    zone_rows = [
        (zone, *centroid, *model.scales)
        for zone, centroid in enumerate(model.centres, 1)
    ]
    table = Table(
        spark, f"{output or create_scratch_folder(spark)}/effort_zones", _ZONES_SCHEMA
    )
    table.replace(create_literal_df(spark, zone_rows, _ZONES_SCHEMA))
    return model.assign(readings, "zone")


def _load_readings(spark: SparkSession, source: str) -> DataFrame:
    return merge_vitals(
        read_table(spark, source, "telemetry_messages"),
        read_table(spark, source, "vitals_history"),
    )


def _load_timestamped_readings(spark: SparkSession, source: str) -> DataFrame:
    return with_reading_time(_load_readings(spark, source)).filter(
        F.isnotnull("reading_time")
    )
