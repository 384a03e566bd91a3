"""Exact quantile computation for large datasets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 8_192


def weighted_quantile(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    quantile: float,
    bounds: tuple[float, float],
    num_bins: int = BINS,
) -> float | None:
    """Return the smallest value whose cumulative integer weight is at least ``quantile`` of the total weight.

    Spark's exact percentile collects all distinct values in one task, and its approximate one depends on row order.
    This function repeatedly narrows a histogram over ``bounds`` to the bin containing the quantile, until that bin
    holds a single value. Each pass scans ``df`` and gains 13 bits of precision, so two or three passes are typical.
    Returns None if the histogram is empty.
    """
    low, high = bounds
    rank = None
    while low < high:
        histogram = (
            df.filter(F.col(value_col).between(low, high))
            .groupBy(F.width_bucket(value_col, F.lit(low), F.lit(high), num_bins))
            .agg(F.min(value_col), F.max(value_col), F.sum(weight_col))
            .collect()
        )
        if not histogram:
            return None
        if rank is None:
            rank = math.ceil(quantile * sum(row[-1] for row in histogram))
        for _, bin_min, bin_max, bin_weight in sorted(histogram):
            if rank <= bin_weight:
                low, high = bin_min, bin_max
                break
            rank -= bin_weight
    return low
