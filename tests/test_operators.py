"""Test skew-resistant operators against plain Python, using random data with half the rows on one hot key."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.clipping import sigma_clip
from deskpulse.operators.components import connected_components
from deskpulse.operators.joins import asof_join, lookup_join, bloom_prefilter
from deskpulse.operators.keyed import (
    earliest_per_key,
    get_first_inserts,
    keyed_upsert,
    latest_per_key,
)
from deskpulse.operators.ordered import (
    build_change_feed,
    with_trailing_aggregates,
    quantile_slices,
    with_running_aggregate,
    sessionize,
)
from deskpulse.operators.quantiles import weighted_quantile
from deskpulse.operators.rows import create_literal_df
from deskpulse.operators.skew import hot_keys
from tests.support import after, assert_same_rows, collect_sorted_tuples


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_literal_df(spark, rows, schema).repartition(3)


def skewed_key(rng):
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.fixture
def log(rng):
    """Return (key, seq, value) rows with unique sequence numbers."""
    return [
        (skewed_key(rng), seq, rng.choice([None, 1, 2, 3]))
        for seq in rng.sample(range(-500, 500), 400)
    ]


LOG_SCHEMA = "key string, seq bigint, value bigint"


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_deduplication_keeps_one_intact_row_per_key(frame, log, kind):
    df = frame(log, LOG_SCHEMA).withColumn("value", F.col("value").cast(kind))
    for deduplicate, index in ((latest_per_key, -1), (earliest_per_key, 0)):
        deduplicated_df = deduplicate(df, ["key"], ["seq"]).withColumn(
            "value", F.col("value").cast("bigint")
        )
        assert_same_rows(
            collect_sorted_tuples(deduplicated_df),
            [group[index] for group in group_by_key(log)],
        )


def test_existing_rows_are_ordered_before_incoming_writes(frame):
    existing_df = frame([("a", 1), ("b", 2)], "key string, value bigint")
    writes_df = frame([("a", -5, None), ("c", 2, 8), ("c", 1, 7)], LOG_SCHEMA)
    assert collect_sorted_tuples(
        keyed_upsert(existing_df, writes_df, ["key"], ["seq"])
    ) == [("a", None, -5), ("b", 2, None), ("c", 8, 2)]
    assert collect_sorted_tuples(
        get_first_inserts(existing_df, writes_df, ["key"], ["seq"])
    ) == [("c", 1, 7)]


@pytest.mark.parametrize(("count", "width"), [(1, 50), (4, 1), (4, 30), (4, 150)])
def test_trailing_aggregates_are_independent_of_slice_width(frame, log, count, width):
    df = frame(log, LOG_SCHEMA)
    result_df = with_trailing_aggregates(
        df,
        ["key"],
        F.floor(df.seq / width),
        ["seq"],
        count,
        before=F.collect_list("seq"),
    )
    expected = [
        (*row, [seq for _, seq, _ in group[max(index - count, 0) : index]])
        for group in group_by_key(log)
        for index, row in enumerate(group)
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("width", [1, 70])
def test_running_total_carries_across_slices(frame, log, width):
    df = frame(log, LOG_SCHEMA).fillna(0)
    result_df = with_running_aggregate(
        df, ["key"], F.floor(F.col("seq") / width), ["seq"], "value", F.sum
    )
    expected = [
        (key, seq, total)
        for group in group_by_key(log)
        for (key, seq, _), total in zip(
            group, accumulate(value or 0 for *_, value in group)
        )
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_quantile_slices_are_ordered_and_balanced_for_sparse_sequences(frame):
    df = frame(
        zip([-(2**63), *range(3_000), *range(2**60, 2**60 + 200), 2**63 - 1]),
        "seq bigint",
    )
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_tuples(
            df.select("seq", quantile_slices(df, "seq").alias("piece"))
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 16


def test_quantile_slices_split_ties_in_first_column(spark):
    df = spark.range(3_000).withColumn("time", F.greatest(F.col("id"), F.lit(2_000)))
    slice_ids = [
        row[-1]
        for row in collect_sorted_tuples(
            df.select("time", "id", quantile_slices(df, "time", "id").alias("piece"))
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 16


def test_sessions_split_only_when_gap_exceeds_threshold(frame, rng):
    events = [(skewed_key(rng), rng.randrange(1_500)) for _ in range(400)]
    expected = []
    for group in group_by_key(events):
        sessions = [[group[0][1]]]
        for _, second in group[1:]:
            if second - sessions[-1][-1] > 10:
                sessions.append([])
            sessions[-1].append(second)
        expected += [
            (group[0][0], after(times[0]), after(times[-1]), len(times))
            for times in sessions
        ]
    df = frame(
        [(key, after(second)) for key, second in events],
        "key string, time timestamp_ntz",
    )
    assert_same_rows(
        collect_sorted_tuples(
            sessionize(df, ["key"], "time", 10, {"size": (F.count("*"), F.sum)})
        ),
        expected,
    )


def test_change_feed_matches_sequential_replay(frame, log):
    state = {"hot": None, "k1": 2, "untouched": 1}
    expected = []
    existing_df = frame(state.items(), "key string, value bigint")
    writes_df = frame(log, LOG_SCHEMA)
    for key, seq, value in sorted(log, key=lambda row: row[1]):
        if key not in state or state[key] != value:
            expected.append((seq, "MODIFY" if key in state else "INSERT", key, value))
        state[key] = value
    changes_df = build_change_feed(existing_df, writes_df, ["key"], ["value"], "seq")
    assert collect_sorted_tuples(changes_df) == expected


@pytest.mark.parametrize("max_age", [None, 0, 900, 2_700])
def test_asof_join_finds_the_latest_event(frame, rng, max_age):
    def sample_timestamp():
        return None if rng.random() < 0.1 else after(300 * rng.randrange(60))

    probes = [
        (probe_id, skewed_key(rng), sample_timestamp()) for probe_id in range(300)
    ]
    events = [(skewed_key(rng), sample_timestamp(), event_id) for event_id in range(60)]
    expected = []
    for probe_id, key, time in probes:
        prior_events = [
            event[1:]
            for event in events
            if event[0] == key and time and event[1] and event[1] <= time
        ]
        candidates = [
            event
            for event in prior_events
            if max_age is None or (time - event[0]).total_seconds() <= max_age
        ]
        expected.append((probe_id, key, time, *max(candidates, default=(None, None))))
    joined_df = asof_join(
        frame(probes, "probe bigint, key string, time timestamp_ntz"),
        frame(events, "key string, happened timestamp_ntz, event bigint"),
        ["key"],
        probe_time="time",
        event_time="happened",
        tiebreak="event",
        max_age_seconds=max_age,
    )
    assert collect_sorted_tuples(joined_df) == expected


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_does_not_drop_or_duplicate_rows(
    frame, rng, as_if_large, how
):
    probes = [
        (rng.choice([None, skewed_key(rng), skewed_key(rng)]), probe_id)
        for probe_id in range(900)
    ]
    lookup = {"hot": 1, "k1": None, "k2": 2, "unasked": 3}
    probe_df = frame(probes, "key string, probe bigint")
    assert len(hot_keys(probe_df, ["key"])) == 2
    joined_df = lookup_join(
        probe_df,
        frame(lookup.items(), "key string, value bigint"),
        ["key"],
        "probe",
        how,
    )
    expected = [
        (key, probe_id, lookup.get(key))
        for key, probe_id in probes
        if how == "left" or key in lookup
    ]
    assert_same_rows(collect_sorted_tuples(joined_df), expected)


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    probe_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(30_000).toDF("key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = collect_sorted_tuples(
            lookup_join(probe_df, lookup_df, ["key"], "id")
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(partition_sizes)[0] < 30_000 / 4


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_keys = {
        key
        for (key,) in bloom_prefilter(
            spark.range(50_000), spark.range(0, 60_000, 10), ["id"]
        ).collect()
    }
    assert retained_keys >= set(range(0, 50_000, 10)) and len(retained_keys) < 5_050


@pytest.mark.parametrize("level", [0.01, 0.5, 0.99])
def test_weighted_quantile_is_exact(frame, rng, level):
    weighted_values = [
        (0.5 + rng.random() ** 9 / 2, rng.randrange(1, 9)) for _ in range(300)
    ]
    values = sorted(value for value, weight in weighted_values for _ in range(weight))
    actual = weighted_quantile(
        frame(weighted_values, "value double, weight bigint"),
        "value",
        "weight",
        level,
        (0.0, 1.0),
    )
    assert actual == values[math.ceil(level * len(values)) - 1]


def test_connected_components_handles_long_chains_stars_and_cycles(frame, rng):
    nodes = rng.sample(range(1_000), 130)
    chain = nodes[:60]
    star = nodes[60:120]
    cycle = nodes[120:129]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [*edges[::5], (nodes[-1], nodes[-1])]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            connected_components(frame(edges, "one bigint, other bigint"))
        ),
        expected,
    )


def reference_sigma_clip(values):
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
                float(min(retained)),
                float(max(retained)),
            )
        retained, iterations = inliers, iterations + 1


def test_sigma_clip_matches_exact_arithmetic(frame, rng):
    groups = {
        "faulty": [rng.gauss(140, 5) for _ in range(200)] + [0.0, 190.0, 1e6, 1e15],
        "many distinct": [100 + i / 1_000 for i in range(20_000)] + [1e200],
        "on the limit": [100.1] * 9 + [100.3],
        "beyond the limit": [100.1] * 10 + [100.3],
        "equal": [0.1] * 7,
        "single": [-3.0],
    }
    df = frame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, rate double",
    )
    clipped_df = sigma_clip(df, "key", "rate", 3.0)
    assert_same_rows(
        collect_sorted_tuples(clipped_df),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )
