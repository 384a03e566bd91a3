"""Per-key row selection for deduplication, upserts, first-insert detection and top-N queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    NumericType,
    TimestampNTZType,
)

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)
_MIN_VERSION = -(2**63)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``rank``.

    Spark applies the limit in each input task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null versions sort lowest."""
    return _deduplicate_by_key(rows, keys, version, latest=True)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``version`` for each key. Null versions sort lowest."""
    return _deduplicate_by_key(rows, keys, version, latest=False)


def keyed_upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``. The latest version of a key replaces the whole row, including nulls."""
    return latest_per_key(
        target_df.unionByName(updates_df, allowMissingColumns=True), keys, version
    )


def get_first_inserts(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return the earliest row in ``updates_df`` for each key that is not in ``target_df``."""
    combined_df = updates_df.unionByName(
        target_df.select(*keys), allowMissingColumns=True
    )
    return earliest_per_key(combined_df, keys, version).filter(F.isnotnull(version[0]))


def get_earliest_and_latest(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the non-key columns of each key's ``earliest`` and ``latest`` rows as two structs, using one shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    order = F.coalesce(version_col, F.lit(_MIN_VERSION))
    structs = (
        F.struct(*(agg_fn(name, order).alias(name) for name in value_cols))
        for agg_fn in (F.min_by, F.max_by)
    )
    return rows.groupBy(*keys).agg(*structs).toDF(*keys, "earliest", "latest")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], latest: bool
) -> DataFrame:
    value_types = {
        field.name: field.dataType for field in rows.schema if field.name not in keys
    }
    has_single_long_version = [value_types[name] for name in version] == [LongType()]
    if has_single_long_version and all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_types.values()
    ):
        # Fixed-width values allow a hash aggregate, which takes two thirds of the time of sorting.
        agg_fn = F.max_by if latest else F.min_by
        order = F.coalesce(version[0], F.lit(_MIN_VERSION))
        deduped_df = rows.groupBy(*keys).agg(
            *(agg_fn(name, order).alias(name) for name in value_types)
        )
    else:
        deduped_df = top_n_per_key(
            rows, keys, [F.desc(name) if latest else F.asc(name) for name in version], 1
        )
    return deduped_df.select(*rows.columns)
