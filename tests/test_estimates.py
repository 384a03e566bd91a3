"""Check that the approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from deskpulse.crosscheck import load_equivalent_sql
from deskpulse.functions.numbers import approx_percentiles
from deskpulse.plans.anomaly.alerts import approx_score_quantiles
from deskpulse.plans.queue.reports import approx_delivery_latency
from deskpulse.plans.telemetry.athletes import approx_vitals_quantiles
from deskpulse.plans.telemetry.traffic import (
    estimate_active_athletes,
    approx_active_athletes,
    approx_heavy_senders,
    build_daily_athlete_sketches,
    find_heavy_senders,
)
from tests.support import (
    assert_matches_sql,
    connect,
    data_folder,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "edge"])
def source(request, edge_source):
    return data_folder("sf0.01") if request.param == "sample" else edge_source


def query_exact_values(source, query_name, key, value, condition="true"):
    query = f"SELECT {key}, list({value} ORDER BY {value}) FROM ({load_equivalent_sql(query_name)}) WHERE {condition}"
    return dict(connect(source).sql(f"{query} GROUP BY ALL").fetchall())


def assert_quantiles(estimates, values, quantiles, rank_error):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values)
        assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values)


def test_percentiles_stay_within_rank_error_for_any_group_size(spark):
    groups = (
        spark.range(1, 9_000, 37)
        .selectExpr("id AS size", "explode(sequence(1, id)) AS value")
        .repartition(7)
    )
    for size, *estimates in (
        groups.groupBy("size")
        .agg(*approx_percentiles("value", [50, 99], 0.001, "p{}"))
        .collect()
    ):
        assert_quantiles(estimates, range(1, size + 1), [0.5, 0.99], 0.001)


def test_delivery_latency(spark, source):
    latencies = query_exact_values(source, "delivery_waits", "sent_date", "wait_micros")
    for day, delivered, max_latency, *estimates in collect_sorted_tuples(
        approx_delivery_latency(spark, source)
    ):
        values = latencies.pop(day)
        assert (delivered, max_latency) == (len(values), values[-1])
        assert_quantiles(estimates, values, [0.5, 0.95, 0.99], 0.001)
    assert not latencies


def test_score_quantiles(spark, source):
    scores = query_exact_values(source, "logged_scores", "responded_at::DATE", "score")
    for day, count, alerts, *estimates in collect_sorted_tuples(
        approx_score_quantiles(spark, source)
    ):
        values = scores.pop(day)
        assert (count, alerts) == (len(values), sum(value > 2 for value in values))
        assert_quantiles(estimates, values, [0.5, 0.9, 0.99], 0.0001)
    assert not scores


def test_vitals_quantiles(spark, source):
    heart_rates, paces = (
        query_exact_values(
            source,
            "vitals_history_merge",
            "athlete_id",
            column,
            "isfinite(hr) AND isfinite(pace)",
        )
        for column in ("hr", "pace")
    )
    for athlete, count, *hr_estimates, pace_estimate in collect_sorted_tuples(
        approx_vitals_quantiles(spark, source)
    ):
        assert count == len(heart_rates[athlete])
        assert_quantiles(
            hr_estimates, heart_rates.pop(athlete), [0.5, 0.95, 0.99], 0.001
        )
        assert_quantiles([pace_estimate], paces[athlete], [0.5], 0.001)
    assert not heart_rates


def test_low_cardinality_athlete_counts_are_exact(spark, source):
    assert_matches_sql(
        approx_active_athletes(spark, source),
        connect(source),
        load_equivalent_sql("exact_active_athletes"),
    )


def test_high_cardinality_athlete_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    # 50,000 athletes a day, of whom 10,000 were active the day before too.
    messages = spark.range(150_000).selectExpr(
        "id AS seq",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id div 50000) AS sent_at",
        "to_json(named_struct('athlete', string(id - id div 50000 * 10000))) AS body",
    )
    empty_df = spark.createDataFrame(
        [], "sent_date date, first_seq bigint, last_seq bigint"
    ).limit(0)
    estimates = collect_sorted_tuples(
        estimate_active_athletes(build_daily_athlete_sketches(messages, empty_df)).drop(
            "deliveries"
        )
    )
    assert [row[1] for row in estimates] == pytest.approx([50_000] * 3, rel=0.03)
    assert [row[2] for row in estimates] == pytest.approx(
        [50_000, 90_000, 130_000], rel=0.03
    )
    duplicated_df = messages.union(messages.limit(999)).repartition(3)
    assert (
        collect_sorted_tuples(
            estimate_active_athletes(
                build_daily_athlete_sketches(duplicated_df, empty_df)
            ).drop("deliveries")
        )
        == estimates
    )


def test_low_cardinality_sender_counts_are_exact(spark, source):
    query = """
        SELECT queue_name, sender_id, count(*) AS deliveries,
               (sum(count(*)) OVER (PARTITION BY queue_name))::BIGINT AS queue_deliveries
        FROM telemetry_messages WHERE sender_id IS NOT NULL GROUP BY queue_name, sender_id
        QUALIFY deliveries >= 0.0095 * queue_deliveries
    """
    assert_matches_sql(approx_heavy_senders(spark, source), connect(source), query)


def test_finds_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    sender = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "one percent")
        .when(bucket < 351, "just below")
    )
    messages = spark.range(400_000).withColumns(
        {
            "queue_name": F.lit("vitals"),
            "sender_id": sender.otherwise(F.col("id").cast("string")),
        }
    )
    actual = dict(
        collect_sorted_tuples(
            find_heavy_senders(messages, 0.01), "sender_id", "deliveries"
        )
    )
    assert actual == pytest.approx({"third": 133_200, "one percent": 4_000}, abs=200)
