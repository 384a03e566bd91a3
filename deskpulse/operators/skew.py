"""Detects hot keys and salts them to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import get_shuffle_partitions
from deskpulse.workspace import sample_for_statistics

# Any key outside the 500 most frequent accounts for at most 0.2% of the rows.
HOT_KEY_CANDIDATES = 500
# Each salt bucket is a quarter the size of an average shuffle partition, so that hashing distributes them evenly.
SALTS_PER_PARTITION = 4


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets, by key hash, for each key that is too frequent for a single task.

    Uses a fixed-size frequent-items sketch, so no input rows are shuffled.
    """
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(HOT_KEY_CANDIDATES)
    )
    ((candidates, total_rows),) = (
        sample_for_statistics(df).agg(top_k, F.count("*")).collect()
    )
    rows_per_salt = math.ceil(
        total_rows / (get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION)
    )
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in candidates
        if count > rows_per_salt
    }


def salt_hot_keys(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join sides. For hot keys, probe rows get one salt and lookup rows are replicated to all."""
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in salt_counts.items()
    )
    num_salts_by_hash = F.expr(f"map({map_entries})").cast("map<bigint, int>")
    num_salts = F.coalesce(
        F.try_element_at(num_salts_by_hash, F.xxhash64(*join_keys)), F.lit(1)
    )
    return (
        probe_df.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
        ),
        lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
