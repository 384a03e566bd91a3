"""Order-dependent computations per key that avoid sorting all rows of a key in one task.

A window partitioned only by key sends all rows of a hot key to a single task. These operators range-partition each key
into slices, process the slices in parallel, and exchange only a few rows per slice. ``slice_by`` is any non-null
expression that is non-decreasing in the sort order. The choice of expression does not affect results.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.times import seconds, time_bucket
from deskpulse.operators.skew import hot_keys
from deskpulse.session import get_shuffle_partitions
from deskpulse.workspace import materialize_if_needed, sample_for_statistics

Aggregate = Callable[[str], Column]

SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 16


def quantile_slices(df: DataFrame, *order: Column | str) -> Column:
    """Build a ``slice_by`` expression that splits ``df`` into roughly equal slices by the integer ``order`` columns.

    No distribution is assumed: values may be sparse, and all columns but the last may be equal in most rows.
    """
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sort_key = F.array(*order).cast("array<bigint>")
    candidates_df = sample_for_statistics(df).select(sort_key.alias("position"))
    candidates_df = candidates_df.filter(F.forall("position", F.isnotnull))
    # Sample one sort key per hash bucket to bound the number of rows collected to the driver.
    key_hash = F.xxhash64("position")
    sample_df = candidates_df.groupBy(
        F.pmod(key_hash, F.lit(num_slices * SAMPLED_ROWS_PER_SLICE))
    ).agg(*(F.min_by(F.get("position", i), key_hash) for i in range(len(order))))
    quantiles = sorted(row[1:] for row in sample_df.collect())[::SAMPLED_ROWS_PER_SLICE]
    bounds = F.parse_json(F.lit(json.dumps(quantiles))).cast("array<array<bigint>>")

    def advance_if_above(index: Column, step: Column) -> Column:
        return F.when(
            sort_key > F.try_element_at(bounds, index + step), index + step
        ).otherwise(index)

    # Binary search for the number of bounds below the sort key.
    steps = [2**power for power in reversed(range(num_slices.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance_if_above)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order: Sequence[str],
    count: int,
    **aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over the preceding ``count`` rows within each key. ``order`` must have no ties.

    Only the first ``count`` rows of a slice depend on earlier slices, and only on their last ``count`` rows, so just
    these boundary rows are shuffled to one partition per key.
    """
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    sliced_df = df.withColumn("_slice", slice_by).withColumns(
        {
            "_head": F.row_number().over(window) <= count,
            "_tail": F.lead("_slice", count).over(window).isNull(),
            **{
                name: agg_expr.over(window.rowsBetween(-count, -1))
                for name, agg_expr in aggregates.items()
            },
        }
    )
    sliced_df = sliced_df.withColumn(
        "_slice", F.when(~(F.col("_head") | F.col("_tail")), F.col("_slice"))
    )
    corrected_cols = {
        name: F.when(
            F.col("_head"), agg_expr.over(window.rowsBetween(-count, -1))
        ).otherwise(F.col(name))
        for name, agg_expr in aggregates.items()
    }
    return sliced_df.withColumns(corrected_cols).drop("_slice", "_head", "_tail")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order: Sequence[Column | str],
    column: str,
    agg_fn: Aggregate,
) -> DataFrame:
    """Replace ``column`` with its running sum, minimum or maximum per key, including the current row.

    Each slice is prefixed with a synthetic row holding the aggregate of all earlier slices. ``df`` is scanned twice.
    """
    sliced_df = df.withColumns({"_slice": slice_by, "_real": F.lit(True)})
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(agg_fn(column).alias(column))
        .withColumns(
            {column: agg_fn(column).over(prefix_window), "_real": F.lit(False)}
        )
        .filter(F.isnotnull(column))
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_real", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(column, agg_fn(column).over(window))
        .filter("_real")
        .drop("_slice", "_real")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, tuple[Column, Aggregate]],
) -> DataFrame:
    """Return one row per session, with ``started_at``, ``ended_at`` and ``measures``.

    A session is a sequence of a key's rows at most ``gap_seconds`` apart. Each measure pairs a partial aggregate with
    the function that merges its results. Rows in a time bucket as wide as the gap always belong to the same session,
    so they are pre-aggregated to at most one row per key and bucket.
    """
    buckets_df = df.groupBy(
        *keys, time_bucket(F.col(time_col), gap_seconds).alias("_slot")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(partial_agg.alias(name) for name, (partial_agg, _) in measures.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_new_session = F.col("started_at") > F.lag("ended_at").over(window) + seconds(
        gap_seconds
    )
    return (
        buckets_df.withColumn("_after_gap", is_new_session)
        .withColumn("_session", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in measures.items()),
        )
        .drop("_session")
    )


def build_change_feed(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    seq_col: str,
) -> DataFrame:
    """Build the change feed of a keyed table, with ``event_name`` set to ``INSERT`` for new keys, else ``MODIFY``.

    No-op updates are dropped. Each update is compared with the previous one for its key, and the first with the target
    row. Only hot keys are sliced; all others need a single shuffle for both comparisons.
    """
    image = F.struct(*value_cols)
    updates_df = materialize_if_needed(updates_df.select(seq_col, *keys, *value_cols))
    target_images_df = target_df.select(*keys, image.alias("_stored"))

    def to_change_events(df: DataFrame) -> DataFrame:
        before_image = F.coalesce("_before", "_stored")
        event = F.when(before_image.isNull(), "INSERT").otherwise("MODIFY")
        return df.filter(~image.eqNullSafe(before_image)).select(
            seq_col, event.alias("event_name"), *keys, *value_cols
        )

    hot_key_hashes = list(hot_keys(updates_df, keys))
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    non_hot_df = updates_df.filter(~is_hot).withColumn(
        "_before", F.lag(image).over(Window.partitionBy(*keys).orderBy(seq_col))
    )
    joined_df = non_hot_df.join(target_images_df, list(keys), "left")
    if not hot_key_hashes:
        return to_change_events(joined_df)
    hot_df = updates_df.filter(is_hot)
    sliced_df = materialize_if_needed(
        with_trailing_aggregates(
            hot_df,
            keys,
            quantile_slices(hot_df, seq_col),
            [seq_col],
            1,
            _before=F.last(image),
        )
    )
    first_updates_df = sliced_df.filter(F.isnull("_before")).join(
        target_images_df.filter(is_hot), list(keys), "left"
    )
    later_updates_df = sliced_df.filter(F.isnotnull("_before"))
    return to_change_events(
        joined_df.unionByName(first_updates_df).unionByName(
            later_updates_df, allowMissingColumns=True
        )
    )
