import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskpulse.crosscheck import load_equivalent_sql
from deskpulse.plans.anomaly.detection import (
    anomaly_forest_fit,
    anomaly_forest_score,
    anomaly_scout,
    athlete_alert_digest,
    vitals_anomaly_detection,
)
from deskpulse.plans.anomaly.queued import queued_vitals_alerts
from deskpulse.streaming.anomaly import (
    stream_anomaly_scout,
    stream_forest_refresh,
    stream_queued_vitals_alerts,
    stream_vitals_anomaly_alerts,
)
from deskpulse.streaming.runner import Trigger
from tests.edge_tables import records, vitals
from tests.support import (
    add_file,
    after,
    assert_matches_sql,
    assert_same_rows,
    connect,
    data_folder,
    make_source,
    stop_at_write,
    stored,
    collect_sorted_tuples,
)

ALERT_COLUMNS = ["athlete_id", "reading_ts", "seq", "hr", "pace", "score"]


@pytest.fixture(scope="module")
def source():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def model(spark, source, tmp_path_factory):
    output = tmp_path_factory.mktemp("trained")
    assert (
        anomaly_forest_fit(spark, source, str(output))
        .where("parent_id IS NULL")
        .count()
        == 50
    )
    return f"{output}/forest"


@pytest.fixture(scope="module")
def detected(spark, source, model):
    return vitals_anomaly_detection(spark, source, model=model)


def assert_alerts_only_outliers(scored_df, source):
    history = (
        pq.read_table(f"{source}/vitals_history.parquet", columns=["hr", "pace"])
        .to_pandas()
        .dropna()
    )
    scored_pdf = scored_df.toPandas().dropna(subset=["hr", "pace"])
    z_scores = (
        ((scored_pdf[["hr", "pace"]] - history.mean()) / history.std())
        .abs()
        .max(axis=1)
    )
    assert (scored_pdf.alert == (scored_pdf.score > 2.0)).all()
    assert (
        scored_pdf.alert[z_scores > 5].mean() >= 0.95
        and scored_pdf.alert[z_scores <= 1].mean() <= 0.01
    )


def test_scores_full_history_with_one_percent_alert_rate(spark, source, model):
    scored_df = anomaly_forest_score(spark, source, model=model)
    query = "SELECT *, hr IS NULL OR pace IS NULL AS unscored FROM vitals_history"
    flagged_df = scored_df.withColumn(
        "unscored", scored_df.score.isNull() & ~scored_df.alert
    ).drop("score", "alert")
    assert_matches_sql(flagged_df, connect(source), query)
    assert scored_df.where("alert").count() / scored_df.count() == pytest.approx(
        0.01, abs=0.001
    )
    assert_alerts_only_outliers(scored_df, source)


def test_detection_scores_only_first_write_of_each_new_key(detected, source):
    query = f"SELECT athlete_id, reading_ts, seq, hr, pace FROM ({load_equivalent_sql('new_readings')})"
    assert_matches_sql(detected.drop("score", "alert"), connect(source), query)
    assert_alerts_only_outliers(detected, source)


def test_digest_matches_detection(spark, source, detected):
    connection = connect(source)
    connection.register("detected", detected.toArrow())
    query = """
        SELECT athlete_id, sent_at::DATE AS sent_date, count(*) AS readings, count(*) FILTER (alert) AS alerts,
               max(score) AS max_score, first(reading_ts ORDER BY score DESC, seq) AS worst_reading_ts
        FROM detected JOIN telemetry_messages USING (seq) GROUP BY ALL
    """
    assert_matches_sql(athlete_alert_digest(spark, source), connection, query)


def test_scout_scores_valid_inserts_and_quarantines_invalid_ones(
    spark, edge_source, output, model
):
    scored_df = anomaly_scout(spark, edge_source, output, model=model)
    inserts_sql = f"FROM ({load_equivalent_sql('change_record_scan')}) WHERE event_name = 'INSERT' AND error"
    connection = connect(edge_source)
    features_df = scored_df.select("envelope_id", "pos", "hr", "pace")
    assert_matches_sql(
        features_df,
        connection,
        f"SELECT envelope_id, pos, hr, pace {inserts_sql} IS NULL",
    )
    invalid_rows = connection.sql(
        f"SELECT envelope_id, pos, error {inserts_sql} IS NOT NULL"
    ).fetchall()
    assert_same_rows(
        stored(spark, output, "unscored_inserts", "envelope_id", "pos", "error"),
        invalid_rows,
    )
    alerts = stored(spark, output, "insert_alerts", "hr", "score", "alert_text")
    assert [hr for hr, *_ in alerts] == [-150.0, 0.5, 1.0, 5.0]
    assert all(
        text == f"TACTICAL ALERT: Anomaly Detected! Score: {score}"
        for _, score, text in alerts
    )


def test_reruns_and_later_corrections_do_not_raise_alerts(
    spark, tmp_path, output, model
):
    bodies = [
        vitals("ann", "t", 400),
        vitals("bob", "t", 140),
        "{x",
        vitals("bob", "t", 400),
    ]
    messages = [
        (seq, seq, "vitals", None, after(seq), text) for seq, text in enumerate(bodies)
    ]
    for name, batch in {
        "first": messages[:3],
        "second": [messages[0], *messages[2:]],
    }.items():
        vitals_anomaly_detection(
            spark,
            make_source(tmp_path / name, telemetry_messages=batch),
            output,
            model=model,
        )
    assert stored(spark, output, "reading_alerts", "athlete_id") == [("ann",)]
    assert stored(spark, output, "vitals", "athlete_id", "hr") == [
        ("ann", 400.0),
        ("bob", 400.0),
    ]
    assert stored(spark, output, "refused_deliveries", "seq", "error") == [
        (2, "malformed")
    ]


def test_streaming_alerts_match_batch_after_restarts(
    spark, tmp_path, output, source, model, detected
):
    messages = pq.read_table(f"{source}/telemetry_messages.parquet").sort_by("seq")
    history = pq.read_table(f"{source}/vitals_history.parquet")
    stream_source = make_source(
        tmp_path / "source", telemetry_messages=messages[:6_000], vitals_history=history
    )
    add_file(stream_source, "telemetry_messages", messages[6_000:])

    def run_stream():
        return stream_vitals_anomaly_alerts(
            spark,
            stream_source,
            output,
            model=model,
            trigger=Trigger(files_per_batch=1),
        )

    for table, written in (("reading_alerts", False), ("vitals", True)):
        with stop_at_write(table, written), pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            run_stream()
    assert collect_sorted_tuples(run_stream(), *ALERT_COLUMNS) == collect_sorted_tuples(
        detected.where("alert"), *ALERT_COLUMNS
    )
    merged = connect(source).sql(
        f"SELECT * EXCLUDE (reading_time) FROM ({load_equivalent_sql('vitals_history_merge')})"
    )
    assert_same_rows(stored(spark, output, "vitals"), merged.fetchall())


def test_refreshed_forest_replaces_old_model_and_adapts_to_drift(
    spark, tmp_path, output, source
):
    rng = np.random.default_rng(8)

    def make_sprint_messages(day):
        seqs = range(1_000 * day, 1_000 * day + 400)
        bodies = [
            vitals("ann", str(seq), rng.normal(260, 5), rng.normal(3, 0.2))
            for seq in seqs
        ]
        return [
            (seq, seq, "vitals", None, after(86_400 * day), text)
            for seq, text in zip(seqs, bodies)
        ]

    history = pq.read_table(f"{source}/vitals_history.parquet")
    clock_skewed_message = (
        0,
        0,
        "vitals",
        None,
        after(86_400 * 10),
        vitals("bob", "early", 140),
    )
    stream_source = make_source(
        tmp_path / "source",
        telemetry_messages=[clock_skewed_message, *make_sprint_messages(1)],
        vitals_history=history,
    )
    add_file(
        stream_source,
        "telemetry_messages",
        make_sprint_messages(10) + make_sprint_messages(11),
    )
    live_df = stream_forest_refresh(
        spark, stream_source, output, trigger=Trigger(files_per_batch=1)
    )
    scored_pdf = live_df.toPandas()
    # The second period is triggered by its 256th reading, not by the future-dated message from a skewed clock.
    assert (
        len(scored_pdf) == 1_201
        and (scored_pdf.model_version == 1 + (scored_pdf.seq > 10_254)).all()
    )
    alert_rates = (
        scored_pdf[scored_pdf.athlete_id == "ann"].groupby("model_version").alert.mean()
    )
    assert alert_rates[1] == 1 and alert_rates[2] < 0.05
    assert len(stored(spark, output, "reading_alerts")) == scored_pdf.alert.sum()

    backfill_dir = str(tmp_path / "backfill")
    anomaly_forest_fit(spark, stream_source, backfill_dir)
    with stop_at_write("forest"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        stream_forest_refresh(spark, stream_source, backfill_dir)
    assert collect_sorted_tuples(
        stream_forest_refresh(spark, stream_source, backfill_dir)
    ) == collect_sorted_tuples(live_df)


def test_streaming_scout_alerts_match_batch(spark, source, model):
    alerts = anomaly_scout(spark, source, model=model).where("alert").drop("alert")
    assert (
        collect_sorted_tuples(
            stream_anomaly_scout(spark, source, model=model), *alerts.columns
        )
        == collect_sorted_tuples(alerts)
        != []
    )


def test_queued_readings_alert_once_in_batch_and_restarted_stream(
    spark, tmp_path, output, model
):
    def make_batch(envelope_id, *bodies):
        return [
            (
                envelope_id,
                "vitals",
                after(envelope_id),
                records(*({"body": text} for text in bodies)),
            )
        ]

    first_batch = make_batch(
        1,
        vitals("ann", "t", 400),
        "{x",
        vitals("old", "t", 400),
        vitals("ann", "t", 150),
    )
    source = make_source(
        tmp_path / "source",
        record_batches=first_batch,
        vitals_history=[("old", "t", 1.0, 1.0)],
    )
    add_file(
        source,
        "record_batches",
        make_batch(2, vitals("bob", "t", 140), vitals("ann", "t", 141)),
    )

    def run_stream():
        return stream_queued_vitals_alerts(
            spark, source, output, model=model, trigger=Trigger(files_per_batch=1)
        )

    with stop_at_write("queued_alerts"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        run_stream()
    for result in (
        run_stream(),
        queued_vitals_alerts(spark, source, output, model=model),
    ):
        assert collect_sorted_tuples(
            result, "athlete_id", "envelope_id", "pos", "hr", "stored_hr", "alert"
        ) == [
            ("ann", 1, 0, 400.0, 141.0, True),
            ("bob", 2, 0, 140.0, 140.0, False),
        ]
    assert collect_sorted_tuples(
        queued_vitals_alerts(spark, source, model=model)
    ) == collect_sorted_tuples(result)
    assert stored(spark, output, "queued_alerts", "athlete_id") == [("ann",)]
    assert stored(spark, output, "refused_records", "envelope_id", "pos", "error") == [
        (1, 1, "malformed")
    ]
