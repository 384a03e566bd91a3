"""File-based output tables with merge-on-read upserts.

Parquet has no transactions, and overwriting a directory destroys the table if the job fails midway. Each write
therefore goes to a new numbered commit directory, which becomes visible only once Spark writes its success marker::

    tickets/_table.json               schema and keys
    tickets/commit=00000001.whole/    full snapshot
    tickets/commit=00000002.append/   rows with new keys
    tickets/commit=00000003.upsert/   rows that replace those with the same key at read time

Write cost scales with the rows written, not with table size. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse import folders
from deskpulse.operators.keyed import latest_per_key

DEFINITION_FILE = "_table.json"
COMMIT, PART = "commit", "part"
# Alphabetical order matters: a compaction must sort after the commit whose number it shares.
APPEND = "append"
UPSERT = "upsert"
WHOLE = "whole"

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A single write to a table. ``label`` identifies the micro-batch that produced it, if any."""

    number: int
    kind: str
    label: str = ""

    @classmethod
    def from_folder(cls, name: str) -> Commit:
        """Parse a commit from its directory name. The inverse of `folder`."""
        number, *rest = name.removeprefix(f"{COMMIT}=").split(".", 2)
        return cls(int(number), *rest)

    @property
    def folder(self) -> str:
        """The commit directory name, which Spark reads as a partition value that sorts in commit order."""
        return f"{COMMIT}={self.number:08d}.{self.kind}.{self.label}".rstrip(".")


@dataclass(frozen=True)
class Table:
    """A table stored in the directory ``path``.

    A write with a ``label`` is skipped if that label is already committed, which makes micro-batch replays idempotent.

    Attributes:
        keys: The primary key columns.
        version: Columns that order rows with the same key. The highest version is kept; ties go to the latest commit.
        initial: The table contents before the first write. Missing columns are filled with null.
        partition: A low-cardinality integer SQL expression, such as a week number. Must be constant for each key.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    initial: DataFrame | None = None
    partition: str | None = None
    format: str = "parquet"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path`` from its definition file."""
        return cls(
            spark,
            path,
            **json.loads(folders.read_text(spark, f"{path}/{DEFINITION_FILE}")),
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes, pruned to the partitions of ``around`` if given."""
        commits = self.commits()
        partition_filter = F.lit(True)
        if around is not None and commits and self.partition:
            partition_filter = F.col(PART).isin(
                [
                    part
                    for (part,) in around.selectExpr(self.partition)
                    .distinct()
                    .collect()
                ]
            )
        return self._current(commits, partition_filter)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table contents with ``df``."""
        self._write(df, WHOLE, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``. The caller must ensure that its keys are not already in the table."""
        if self.initial is not None and not self.is_written():
            df = self._conform(df).unionByName(self.read())
        self._write(df, APPEND, label)

    def insert_new(self, df: DataFrame, label: str = "") -> None:
        """Insert rows whose key is not in the table, leaving existing rows unchanged. ``df`` must have unique keys."""
        self.append(self.missing(df), label)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if self.initial is None and not self.is_written():
            return df
        return df.join(
            self.read(around=df).select(*self.keys), list(self.keys), "left_anti"
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df`` by key, keeping any existing row that has a higher version.

        If the table has no version columns, ``df`` must have unique keys.
        """
        df = self._conform(df)
        is_first_write = not self.is_written()
        if is_first_write and self.initial is not None:
            initial_df = self.read()
            df = df.unionByName(
                initial_df
                if self.version
                else initial_df.join(df, list(self.keys), "left_anti")
            )
        if self.version:
            df = latest_per_key(df, self.keys, self.version)
        self._write(df, WHOLE if is_first_write else UPSERT, label)

    def compact(self) -> None:
        """Rewrite the table as a single commit to avoid merging on read. Older commits are retained but not read.

        The new commit reuses the number of the last commit it covers, so compaction can run alongside the writer.
        """
        commits = self.commits()
        if len(commits) > 1:
            self._save(
                self._current(commits, F.lit(True)),
                Commit(commits[-1].number, WHOLE, uuid.uuid4().hex),
            )

    def commits(self) -> list[Commit]:
        """Return the completed commits from the latest full snapshot onward, oldest first."""
        active_commits = []
        for commit in filter(self._is_finished, reversed(self._begun())):
            active_commits.append(commit)
            if commit.kind == WHOLE:
                break
        return active_commits[::-1]

    def is_written(self, label: str | None = None) -> bool:
        """Return whether the table has a completed commit, matching ``label`` if given."""
        return any(
            label in (None, commit.label) and self._is_finished(commit)
            for commit in self._begun()
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._fields.names).to(self._fields)

    def _begun(self) -> list[Commit]:
        names = folders.list_child_names(self.spark, self.path)
        return [
            Commit.from_folder(name) for name in names if name.startswith(f"{COMMIT}=")
        ]

    def _is_finished(self, commit: Commit) -> bool:
        return folders.exists(self.spark, f"{self.path}/{commit.folder}/_SUCCESS")

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return (self.spark.range(0) if self.initial is None else self.initial).to(
                self._fields
            )
        schema = f"{self.schema}, {PART} bigint" if self.partition else self.schema
        reader = self.spark.read.format(self.format).schema(
            f"{schema}, {COMMIT} string"
        )
        return reader.load(
            [f"{self.path}/{commit.folder}" for commit in commits], basePath=self.path
        )

    def _current(
        self, commits: Sequence[Commit], partition_filter: Column
    ) -> DataFrame:
        """Merge ``commits`` into a snapshot.

        Only keys written since the first upsert are merged, so a few upserts do not shuffle the whole table.
        """
        first_upsert_index = next(
            (i for i, commit in enumerate(commits) if commit.kind == UPSERT),
            len(commits),
        )
        df = self._stored(commits[:first_upsert_index]).filter(partition_filter)
        if commits[first_upsert_index:]:
            delta_df = self._stored(commits[first_upsert_index:]).filter(
                partition_filter
            )
            key = F.struct(*self.keys)
            join_args = delta_df.select(key.alias("_key")).distinct(), key == F.col(
                "_key"
            )
            candidates = df.join(*join_args, "left_semi").unionByName(delta_df)
            merged_df = latest_per_key(candidates, self.keys, [*self.version, COMMIT])
            df = df.join(*join_args, "left_anti").unionByName(merged_df)
        return df.select(*self._fields.names)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if label and self.is_written(label):
            return
        if not folders.exists(self.spark, f"{self.path}/{DEFINITION_FILE}"):
            definition = {
                name: getattr(self, name)
                for name in ("schema", "keys", "version", "partition", "format")
            }
            folders.write_text(
                self.spark, f"{self.path}/{DEFINITION_FILE}", json.dumps(definition)
            )
        commit_number = 1 + max((commit.number for commit in self._begun()), default=0)
        self._save(df, Commit(commit_number, kind, label))

    def _save(self, df: DataFrame, commit: Commit) -> None:
        writer = self._conform(df).write
        if self.partition:
            writer = (
                self._conform(df)
                .withColumn(PART, F.expr(self.partition))
                .write.partitionBy(PART)
            )
        writer.save(f"{self.path}/{commit.folder}", self.format, **_WRITE_OPTIONS)
        _log.info("Wrote %s/%s", self.path, commit.folder)
