import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from deskpulse.operators.rows import create_literal_df
from deskpulse.sinks import jdbc
from deskpulse.sinks.jdbc import JdbcTable
from deskpulse.sinks.tables import Table
from tests.support import collect_sorted_tuples

SCHEMA = "key string, value string, seq bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_upsert_keeps_highest_version_regardless_of_load_order(
    spark, output, rows, file_format
):
    table = Table(spark, output, SCHEMA, ["key"], ["seq"], format=file_format)
    table.upsert(rows(("a", "new", 5), ("a", "old", 1), ("b", "old", 2)))
    table.upsert(rows(("a", "late", 3), ("b", None, 4), ("c", "new", 6)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", "new", 5),
        ("b", None, 4),
        ("c", "new", 6),
    ]


def test_read_with_around_prunes_partitions(spark, output, capsys):
    table = Table(spark, output, "id bigint, load int", ["id"], partition="id div 500")
    for load_id in range(3):
        table.upsert(
            spark.range(1_000 * load_id, 1_000 * load_id + 1_500).withColumn(
                "load", F.lit(load_id)
            )
        )
    pruned_df = Table.open(spark, output).read(around=spark.range(1_200, 1_203))
    pruned_df.explain("formatted")
    scans = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
    assert scans and all(re.search(r"part#\w+ = 2", scan) for scan in scans)
    assert collect_sorted_tuples(pruned_df) == [(key, 1) for key in range(1_000, 1_500)]


def test_read_after_small_upsert_does_not_shuffle_table(spark, output, capsys):
    table = Table(spark, output, "id bigint, load int", ["id"])
    for load_id, row_count in enumerate([10_000, 3]):
        table.upsert(spark.range(row_count).withColumn("load", F.lit(load_id)))
    table.read().explain()
    plan = capsys.readouterr().out
    assert re.search(r"BroadcastHashJoin.*LeftAnti", plan[: plan.index("Exchange")])
    assert collect_sorted_tuples(table.read().groupBy("load").count()) == [
        (0, 9_997),
        (1, 3),
    ]


def test_compaction_preserves_concurrent_write(spark, output, rows, monkeypatch):
    table = Table(spark, output, SCHEMA, ["key"], partition="ascii(key)")
    original_save = Table._save
    for value in ("first", "second"):
        table.upsert(rows(("a", value, 1), ("b", value, 1)))

    def save_after_concurrent_write(self, compacted_df, commit):
        monkeypatch.undo()
        table.upsert(rows(("a", "meanwhile", 1)))
        original_save(self, compacted_df, commit)

    monkeypatch.setattr(Table, "_save", save_after_concurrent_write)
    table.compact()
    assert [commit.kind for commit in table.commits()] == ["whole", "upsert"]
    assert collect_sorted_tuples(table.read(), "value") == [("meanwhile",), ("second",)]


def test_unversioned_upsert_overwrites_earlier_loads_and_initial_rows(
    spark, output, rows
):
    table = Table(
        spark,
        output,
        SCHEMA,
        ["key"],
        initial=rows(("a", "first", 0), ("b", "first", 0)).drop("seq"),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", "first", None),
        ("b", "first", None),
    ]
    table.upsert(rows(("a", "second", 9), ("c", "second", 9)))
    table.upsert(rows(("c", "third", 1)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", "second", 9),
        ("b", "first", None),
        ("c", "third", 1),
    ]


def test_insert_new_does_not_update_existing_rows(spark, output, rows):
    table = Table(spark, output, SCHEMA, ["key"], initial=rows(("a", "first", 1)))
    for value in ("second", "third"):
        table.insert_new(rows(("a", value, 2), ("b", value, 2)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", "first", 1),
        ("b", "second", 2),
    ]
    assert spark.read.parquet(output).count() == 2


def test_labeled_append_is_idempotent_across_compaction(spark, output, rows):
    table = Table(spark, output, SCHEMA)
    for label in ("batch-1", "batch-1", "batch-2"):
        table.append(rows(("a", label, 1)), label)
    Table.open(spark, output).compact()
    table.append(rows(("a", "replayed", 1)), "batch-2")
    assert len(table.commits()) == 1
    assert collect_sorted_tuples(table.read(), "value") == [("batch-1",), ("batch-2",)]


def test_failed_write_leaves_table_unchanged(spark, output, rows):
    table = Table(spark, output, SCHEMA, ["key"], ["seq"])
    table.upsert(rows(("a", "kept", 1)))
    with pytest.raises((Py4JJavaError, SparkRuntimeException)):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    # Simulate a job that failed after moving its files into place but before writing the _SUCCESS marker.
    table.upsert(rows(("a", "half written", 2)), "batch-1")
    Path(output, table.commits()[-1].folder, "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [("a", "kept", 1)]
    table.upsert(rows(("a", "rerun", 2)), "batch-1")
    assert collect_sorted_tuples(table.read()) == [("a", "rerun", 2)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output, rows):
    table = Table(spark, output, SCHEMA)
    assert table.read().isEmpty()
    table.replace(rows(("a", "old", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", "new", 2)))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", "old", 1)], [("b", "new", 2)])


@pytest.fixture
def database(spark, jdbc_url):
    return JdbcTable(
        spark,
        jdbc_url,
        "results",
        "key string, value string, seq bigint not null",
        "seq",
    )


def test_jdbc_insert_creates_table_and_adds_only_missing_rows(database, rows):
    long_text = "é" * 70_000
    database.insert_new(rows())
    database.insert_new(rows(("a", None, -(2**63)), ("b", long_text, 2)))
    database.insert_new(rows(("b", "changed", 2), ("c", "", 2**63 - 1)))
    stored_df = database.read(-(2**63), 2**63 - 1)
    assert collect_sorted_tuples(stored_df) == [
        ("a", None, -(2**63)),
        ("b", long_text, 2),
        ("c", "", 2**63 - 1),
    ]


def test_jdbc_insert_recovers_from_already_committed_task(database, rows, monkeypatch):
    original_materialize = jdbc.materialize
    conflicting_writes = [rows(("a", "x", 1))]

    def materialize_then_inject_conflict(df):
        missing_df = original_materialize(df)
        if conflicting_writes:
            conflicting_writes.pop().write.jdbc(database.url, database.name, "append")
        return missing_df

    monkeypatch.setattr(jdbc, "materialize", materialize_then_inject_conflict)
    database.insert_new(rows(("a", "x", 1), ("b", "y", 2)))
    assert collect_sorted_tuples(database.read(1, 2)) == [("a", "x", 1), ("b", "y", 2)]


def test_jdbc_insert_adds_missing_primary_key(database, rows):
    database.spark.createDataFrame([], database.schema).write.jdbc(
        database.url, database.name
    )
    database.insert_new(rows(("a", "x", 1)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        rows(("b", "y", 1)).write.jdbc(database.url, database.name, "append")
