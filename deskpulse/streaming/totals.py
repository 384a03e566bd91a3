"""Running aggregates stored in a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from deskpulse.operators.joins import semi_join
from deskpulse.operators.ordered import Aggregate
from deskpulse.sinks.tables import Table
from deskpulse.workspace import materialize


def add_to_totals(
    totals: Table,
    df: DataFrame,
    measures: Mapping[str, tuple[Column, Aggregate]],
    label: str,
) -> None:
    """Aggregate ``df`` and merge it into ``totals``, upserting only the affected keys. Idempotent per ``label``.

    Each measure pairs an aggregate expression with the function that merges its result with the stored value.
    """
    updates_df = df.groupBy(*totals.keys).agg(
        *(agg_expr.alias(name) for name, (agg_expr, _) in measures.items())
    )
    if totals.is_written():
        batch_totals_df = materialize(updates_df)
        grouped = batch_totals_df.unionByName(
            semi_join(totals.read(around=batch_totals_df), batch_totals_df, totals.keys)
        ).groupBy(*totals.keys)
        updates_df = grouped.agg(
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in measures.items())
        )
    totals.upsert(updates_df, label)
