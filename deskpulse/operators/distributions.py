"""Exact distances between distributions of any cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.ordered import quantile_slices, with_running_aggregate
from deskpulse.workspace import materialize


def compute_ks_distances(
    samples: DataFrame, baseline: DataFrame, group: str, feature: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between each ``group`` and the baseline, per ``feature``.

    ``value`` must be finite and ``group`` non-null. Also returns ``sample_rows`` and ``baseline_rows``; the distance is
    null if there are no baseline rows. The two empirical CDFs differ most at or just before a sample value, so only
    those points are compared.
    """
    combined_df = samples.select(group, feature, "value").unionByName(
        baseline.select(feature, "value"), True
    )
    counts_df = materialize(
        combined_df.groupBy(group, feature, "value").agg(F.count("*").alias("rows"))
    )
    # Map values of any magnitude to a monotonically non-decreasing integer.
    slice_by = quantile_slices(
        counts_df, F.floor(F.signum("value") * F.log1p(F.abs("value")) * 2**40)
    )

    n_baseline = F.sum(F.when(F.isnull(group), F.col("rows")).otherwise(0))
    baseline_counts = counts_df.groupBy(feature, "value").agg(
        n_baseline.alias("baseline_at"), n_baseline.alias("baseline_up_to")
    )
    sample_counts = counts_df.filter(F.isnotnull(group)).withColumn(
        "up_to", F.col("rows")
    )
    totals_df = sample_counts.groupBy(group, feature).agg(
        F.sum("rows").alias("sample_rows")
    )
    totals_df = materialize(
        totals_df.join(
            counts_df.groupBy(feature).agg(n_baseline.alias("baseline_rows")), feature
        )
    )

    def cdf_diff_sql(sample_cumsum: str, baseline_cumsum: str) -> str:
        return f"abs(({sample_cumsum}) / sample_rows - try_divide({baseline_cumsum}, baseline_rows))"

    diff_at = cdf_diff_sql("up_to", "baseline_up_to")
    diff_before = cdf_diff_sql("up_to - `rows`", "baseline_up_to - baseline_at")
    return (
        with_running_aggregate(
            sample_counts, [group, feature], slice_by, ["value"], "up_to", F.sum
        )
        .join(
            with_running_aggregate(
                baseline_counts, [feature], slice_by, ["value"], "baseline_up_to", F.sum
            ),
            [feature, "value"],
        )
        .join(totals_df, [group, feature])
        .groupBy(group, feature, "sample_rows", "baseline_rows")
        .agg(F.max(F.greatest(F.expr(diff_at), F.expr(diff_before))).alias("distance"))
    )
