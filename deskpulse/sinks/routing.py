"""Routes the accepted and rejected rows of a validated DataFrame to separate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from deskpulse.operators.rows import accepted, refused
from deskpulse.sinks.tables import Table
from deskpulse.workspace import materialize_if_needed, scratch_scope, run_concurrently

Write = Callable[[DataFrame], object]


def write_validated(
    validated_df: DataFrame, write_accepted: Write, write_rejected: Write
) -> None:
    """Write accepted and rejected rows concurrently.

    The input is temporarily materialized if needed, so that validation runs only once.
    """
    spark = validated_df.sparkSession
    with scratch_scope(spark):
        df = materialize_if_needed(validated_df)
        run_concurrently(
            spark,
            lambda: write_accepted(accepted(df)),
            lambda: write_rejected(refused(df)),
        )


def update_failures(failure_table: Table, outcomes: DataFrame, label: str = "") -> None:
    """Upsert rejected ``outcomes`` into ``failure_table`` and remove earlier failures that have now succeeded."""
    keys = list(failure_table.keys)
    if (
        failure_table.is_written()
        and not failure_table.read()
        .join(accepted(outcomes), keys, "left_semi")
        .isEmpty()
    ):
        unchanged_df = failure_table.read().join(outcomes, keys, "left_anti")
        failure_table.replace(
            unchanged_df.unionByName(refused(outcomes).select(*unchanged_df.columns)),
            label,
        )
    else:
        failure_table.upsert(refused(outcomes), label)
