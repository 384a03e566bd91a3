"""Joins that tolerate skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.times import epoch_micros, seconds, time_bucket
from deskpulse.operators.ordered import quantile_slices, with_running_aggregate
from deskpulse.operators.rows import evaluate_once
from deskpulse.operators.skew import hot_keys, salt_hot_keys
from deskpulse.workspace import materialize

# Size of the single-hash Bloom filter: 16 MiB, with a 7% false positive rate at ten million keys.
BLOOM_FILTER_BITS = 2**27
MIN_SLICE_SECONDS = 600


def lookup_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join each row of ``probe_df`` to the row of ``lookup_df`` with the same key.

    Probe rows with a hot key, including the null key, are salted by the ``spread_by`` column, and only the lookup rows
    for those keys are replicated. Detecting hot keys takes an extra scan of ``probe_df``, so pass it through
    `materialize_if_needed` if it is expensive. Spark's own size check decides whether to broadcast ``lookup_df``.
    """
    if how == "inner":
        # A native inner join may broadcast the probe side, leaving one task to process every match for a hot key.
        joined_df = lookup_join(
            probe_df, lookup_df.withColumn("_stored", F.lit(True)), keys, spread_by
        )
        return (
            evaluate_once(joined_df, _found=F.col("_stored"))
            .filter("_found")
            .drop("_stored", "_found")
        )
    skewed_keys = hot_keys(probe_df, keys)
    if not skewed_keys:
        return probe_df.join(lookup_df, list(keys), "left")
    salted_df, replicated_df = salt_hot_keys(
        probe_df, lookup_df, keys, spread_by, skewed_keys
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``. Only ``keys_df`` may have many rows per key."""
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi").select(
        *df.columns
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df`` using a fixed-size Bloom filter, without shuffling ``df``.

    Intended for rows that are too wide to shuffle and expensive to process. Follow with an exact join to remove
    false positives.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(BLOOM_FILTER_BITS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        keys_df.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    broadcast_words = df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in nonzero_words.columns]
    )

    @F.arrow_udf("boolean")
    def is_bit_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bitset = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
        np.put(bitset, *broadcast_words.value)
        for indices in map(np.asarray, batches):
            yield pa.array(bitset[indices // 64] >> (indices % 64) & 1 == 1)

    return df.filter(is_bit_set(bit_index))


def asof_join(
    probe_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    tiebreak: str,
    max_age_seconds: int | None = None,
) -> DataFrame:
    """Join each probe row to the latest event for its key at or before its timestamp, with nulls if there is none.

    Timestamp ties resolve to the event with the highest ``tiebreak``. Both inputs are unioned into one timeline and
    matched with a running maximum, which avoids a pairwise join and lets hot keys be partitioned by time.
    """
    event_cols = list(
        dict.fromkeys(
            [
                event_time,
                tiebreak,
                *(name for name in events_df.columns if name not in keys),
            ]
        )
    )
    event_structs_df = events_df.filter(F.isnotnull(event_time)).select(
        *keys,
        F.col(event_time).alias(probe_time),
        F.struct(*event_cols).alias("_event"),
    )
    timeline = probe_df.unionByName(
        event_structs_df, allowMissingColumns=True
    ).withColumn("_probe", F.isnull("_event"))
    match = F.col("_event")
    if max_age_seconds is None:
        matched_df = _match_latest_event(materialize(timeline), keys, probe_time)
    else:
        matched_df = _match_latest_event_within_age(
            timeline, keys, probe_time, max_age_seconds
        )
        match = F.when(
            match[event_time] >= F.col(probe_time) - seconds(max_age_seconds), match
        )
    return matched_df.filter("_probe").select(
        *probe_df.columns, *(match[name].alias(name) for name in event_cols)
    )


def _match_latest_event(
    timeline: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    # The hash allows rows with identical timestamps to be split across slices.
    sort_cols = {
        "_micros": epoch_micros(F.col(time_col)),
        "_hash": F.xxhash64(*timeline.columns),
    }
    timestamped_df = evaluate_once(timeline.filter(F.isnotnull(time_col)), **sort_cols)
    slice_by = quantile_slices(
        timestamped_df, "_micros", F.col("_probe").cast("int"), "_hash"
    )
    matched_df = with_running_aggregate(
        timestamped_df, keys, slice_by, [time_col, "_probe"], "_event", F.max
    ).drop(*sort_cols)
    return matched_df.unionByName(timeline.filter(F.isnull(time_col)))


def _match_latest_event_within_age(
    timeline: DataFrame, keys: Sequence[str], time_col: str, max_age_seconds: int
) -> DataFrame:
    """Match in one shuffle by replicating each event to the slices it can match (at most three), with no carry-over."""
    slice_seconds = max(MIN_SLICE_SECONDS, math.ceil(max_age_seconds / 2))
    # Probe rows with a null timestamp never match. Distribute them by hash, since a hot key may have only such rows.
    first_slice = F.coalesce(
        time_bucket(F.col(time_col), slice_seconds), F.hash(*timeline.columns)
    )
    max_offset = F.when(F.col("_probe"), 0).otherwise(
        math.ceil(max_age_seconds / slice_seconds)
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_col, "_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_later", F.explode(F.sequence(F.lit(0), max_offset)))
        .withColumn("_slice", first_slice + F.col("_later"))
        .withColumn("_event", F.max("_event").over(window))
    )
