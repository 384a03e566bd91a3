"""The threshold alert rule, and jobs that apply it to scores logged from a hosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.numbers import approx_percentiles
from deskpulse.functions.text import fill_template
from deskpulse.models.forest import ALERT_THRESHOLD
from deskpulse.plans.responses.replies import ANOMALY, extract_replies
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

# Log monitors match on this message.
ALERT_TEXT = "TACTICAL ALERT: Anomaly Detected! Score: {score}"


def with_alerts(scored_df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add an ``alert`` flag, true only when ``score`` exceeds ``threshold``, and the corresponding ``alert_text``."""
    score = F.col("score")
    # Spark treats NaN as greater than any number.
    is_alert = F.coalesce((score > threshold) & ~F.isnan(score), F.lit(False))
    alert_text = F.when(is_alert, fill_template(ALERT_TEXT, score=score.cast("string")))
    return scored_df.withColumns({"alert": is_alert, "alert_text": alert_text})


def anomaly_threshold_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Insert an alert into ``score_alerts`` for each logged score above ``threshold``.

    Scores equal to ``threshold`` and strings such as ``"NaN"`` do not trigger an alert. Returns the alert log.
    """
    schema = "response_id bigint, responded_at timestamp_ntz, score double, alert_text string"
    alerts_table = Table(
        spark,
        f"{output or create_scratch_folder(spark)}/score_alerts",
        schema,
        keys=["response_id"],
    )
    alerts_table.insert_new(
        with_alerts(_read_logged_scores(spark, source), threshold).filter("alert")
    )
    return alerts_table.read()


def approx_score_quantiles(
    spark: SparkSession, source: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Estimate daily percentiles of logged scores (0.01% rank error) to check that ``threshold`` is still suitable."""
    return (
        with_alerts(_read_logged_scores(spark, source), threshold)
        .groupBy(F.to_date("responded_at").alias("response_date"))
        .agg(
            F.count("*").alias("scores"),
            F.count_if("alert").alias("alerts"),
            *approx_percentiles("score", [50, 90, 99], rank_error=0.0001, name="p{}"),
        )
    )


def _read_logged_scores(spark: SparkSession, source: str) -> DataFrame:
    return extract_replies(
        read_table(spark, source, "model_responses"), [ANOMALY]
    ).filter("usable")
