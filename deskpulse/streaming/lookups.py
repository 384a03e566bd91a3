"""Input table lookups for micro-batches, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators.joins import semi_join
from deskpulse.sinks.partitions import bucket_by_hash, rebalance_by_partition
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table, stream_table
from deskpulse.streaming.runner import Trigger, run_stream


class Lookup:
    """A copy of the input table ``name`` in ``folder``, transformed by ``prepare`` and bucketed by ``keys``.

    Each input file is copied once, on the first lookup after it arrives, so the copy is reused across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        folder: str,
        keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._input = (spark, source, name)
        self._folder = folder
        self._keys = keys
        self._prepare = prepare
        source_df = read_table(*self._input)
        self._copy = bucket_by_hash(
            Table(
                spark,
                f"{folder}/{name}",
                prepare(source_df).schema.toNullable().toDDL(),
            ),
            keys,
            source_df,
        )
        self._copied_files: set[str] = set()

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``keys_df``, scanning only the matching buckets. Evaluates ``keys_df`` twice."""
        input_files = set(read_table(*self._input).inputFiles())
        if input_files != self._copied_files:
            run_stream(
                stream_table(*self._input),
                "copy",
                self._folder,
                self._add,
                Trigger(),
                compact=[self._copy],
            )
            self._copied_files = input_files
        return semi_join(self._copy.read(around=keys_df), keys_df, self._keys)

    def _add(self, batch_df: DataFrame, label: str) -> None:
        self._copy.append(
            rebalance_by_partition(self._prepare(batch_df), self._copy), label
        )
