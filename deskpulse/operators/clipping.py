"""Iterative sigma clipping per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.skew import hot_keys, salt_hot_keys
from deskpulse.workspace import materialize, create_scratch_folder, scratch_scope

# Keep values exactly on the clipping threshold regardless of floating-point error.
ERROR_MARGIN = 1 + 1e-12


def sigma_clip(
    df: DataFrame, key: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Drop values more than ``num_stddevs`` standard deviations from their key's mean, repeating until convergence.

    Values must be finite. Returns per key the ``total`` and ``kept`` counts, the number of ``passes`` that dropped
    values, and the ``mean``, ``stddev``, ``low`` and ``high`` of the remaining values. Each pass aggregates the
    distinct values of the keys that have not yet converged.
    """
    if num_stddevs < 1:
        raise ValueError("Below one deviation, clipping can drop every value.")

    def is_inlier(column: str) -> Column:
        return F.abs(
            _min_max_scale(column) - F.col("centre")
        ) <= num_stddevs * ERROR_MARGIN * F.col("spread")

    def join_key_stats(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
        salted_df, replicated_df = salt_hot_keys(
            counts_df, stats_df, [key], "value", skewed_keys
        )
        return salted_df.join(replicated_df, [key, "_salt"], "left")

    output_dir = create_scratch_folder(df.sparkSession)
    converged_dfs = []
    with scratch_scope(df.sparkSession):
        counts_df = materialize(
            df.groupBy(key, F.col(value_col).alias("value")).agg(
                F.count("*").alias("weight")
            )
        )
        totals_df = counts_df.groupBy(key).agg(F.sum("weight").alias("total"))
        skewed_keys = hot_keys(counts_df, [key])
        while not (converged_dfs and counts_df.isEmpty()):
            ranges_df = counts_df.groupBy(key).agg(
                F.min("value").alias("low"), F.max("value").alias("high")
            )
            moments_df = materialize(
                _compute_moments(join_key_stats(counts_df, ranges_df), key)
            )
            has_converged = is_inlier("low") & is_inlier("high")
            converged_dfs.append(
                moments_df.filter(has_converged).withColumn(
                    "passes", F.lit(len(converged_dfs))
                )
            )
            counts_df = materialize(
                join_key_stats(counts_df, moments_df)
                .filter(~has_converged & is_inlier("value"))
                .select(*counts_df.columns)
            )
        mean = (1 - F.col("centre")) * F.col("low") + F.col("centre") * F.col("high")
        stddev = 2 * F.col("spread") * _half_range()
        summary_df = totals_df.join(
            reduce(DataFrame.unionByName, converged_dfs), key
        ).withColumns({"mean": mean, "stddev": stddev})
        summary_df = summary_df.select(
            key, "total", "kept", "passes", "mean", "stddev", "low", "high"
        )
        return materialize(summary_df, folder=output_dir)


def _half_range() -> Column:
    return F.col("high") / 2 - F.col("low") / 2


def _min_max_scale(column: str) -> Column:
    """Scale from [``low``, ``high``] to [0, 1] to avoid catastrophic cancellation and overflow when squaring."""
    return F.coalesce(
        F.try_divide(F.col(column) / 2 - F.col("low") / 2, _half_range()), F.lit(0.0)
    )


def _compute_moments(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute the count, mean and standard deviation of each key's scaled values."""
    scaled = _min_max_scale("value")
    count = F.sum("weight")
    mean, mean_square = (
        F.sum(term * F.col("weight")) / count for term in (scaled, scaled * scaled)
    )
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))
    return counts_df.groupBy(key, "low", "high").agg(
        count.alias("kept"), mean.alias("centre"), stddev.alias("spread")
    )
