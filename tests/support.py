"""Helpers that build small input tables and compare results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from deskpulse.sinks.tables import DEFINITION_FILE, Table
from deskpulse.sources.tables import SCHEMAS

START = datetime(2024, 1, 10)
# Disable automatic broadcast joins so that Spark plans as it would for large inputs.
LARGE_INPUT_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def after(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def body(**fields: object) -> str:
    return json.dumps(fields)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[name].split(",")
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(source: str | Path, name: str, rows: pa.Table | Iterable[tuple]) -> None:
    """Add a Parquet file to a table, with a later modification time than its existing files."""
    folder = Path(source) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    part_index = len(list(folder.iterdir()))
    temp_path = folder / "_draft"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(name, rows), temp_path
    )
    os.utime(temp_path, (1.7e9 + part_index, 1.7e9 + part_index))
    temp_path.rename(folder / f"part-{part_index}.parquet")


def make_source(folder: Path, **tables: pa.Table | Iterable[tuple]) -> str:
    """Create a source directory with the given tables, leaving all other tables empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def stored(spark: SparkSession, output: str, table: str, *columns: str) -> list[tuple]:
    """Read a job's output table as a sorted list of tuples."""
    return collect_sorted_tuples(
        Table.open(spark, f"{output}/{table}").read(), *columns
    )


def snapshot_tables(spark: SparkSession, output: str) -> dict[str, list[str]]:
    """Read every table under ``output``, converting rows to strings so that NaN values compare equal."""
    names = [
        str(file.parent.relative_to(output))
        for file in Path(output).rglob(DEFINITION_FILE)
    ]
    return {name: list(map(repr, stored(spark, output, name))) for name in names}


def run_for_selected_tests(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run`` with the ``name`` parameter of each selected test that uses the requesting fixture.

    Small jobs leave cores idle, so four run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in names}


_stops: dict[str, bool] = {}
_original_write = Table._write


def write_unless_stopped(table: Table, *arguments: object) -> None:
    """Wrap `Table._write` to inject the failures registered by `stop_at_write`."""
    write_flags = [
        written
        for suffix, written in _stops.copy().items()
        if table.path.endswith(suffix)
    ]
    if all(write_flags):
        _original_write(table, *arguments)
    if write_flags:
        raise InterruptedError


@contextmanager
def stop_at_write(table: str, written: bool = True) -> Iterator[None]:
    """Inject a failure just after a write to ``table`` (a name or full path), or just before if ``written`` is false."""
    suffix = f"/{table.lstrip('/')}"
    _stops[suffix] = written
    try:
        yield
    finally:
        del _stops[suffix]


class _TreeBuilder(HTMLParser):
    """Finds headline elements with the standard library's parser, independently of deskpulse's own scanner."""

    def __init__(self):
        super().__init__()
        self.open, self.matches = [], []

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "meta", "hr"):
            text_parts = []
            if tag == "h3" or (
                tag == "a" and any(name == "article" for name, _ in self.open)
            ):
                self.matches.append(text_parts)
            self.open.append((tag, text_parts))

    def handle_endtag(self, tag):
        depths = [depth for depth, (name, _) in enumerate(self.open) if name == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not any(name in ("script", "style") for name, _ in self.open):
            for _, text_parts in self.open:
                text_parts.append(data)


def extract_headlines(html: str | None) -> list[str]:
    parser = _TreeBuilder()
    parser.feed(html or "")
    parser.close()
    return [" ".join("".join(text_parts).split()) for text_parts in parser.matches]


@cache
def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the ``source`` tables as views and parsed headlines as ``page_elements``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(f"{source}/{name}.parquet"))
    elements = [
        {"page_id": page_id, "pos": pos, "element_text": text}
        for page_id, html in connection.sql(
            "SELECT page_id, html FROM news_pages"
        ).fetchall()
        for pos, text in enumerate(extract_headlines(html))
    ]
    schema = pa.schema(
        [("page_id", pa.int64()), ("pos", pa.int32()), ("element_text", pa.string())]
    )
    connection.register("page_elements", pa.Table.from_pylist(elements, schema))
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order and floating-point error."""
    arrow_result = result.toArrow() if isinstance(result, DataFrame) else result
    actual = connection.from_arrow(arrow_result)
    expected = connection.sql(query)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert_same_rows(actual.fetchall(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got!r:.600} != {wanted!r:.600}"
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def key(value: object) -> tuple:
        if value is None or value != value:
            return (value is not None, 0)
        if isinstance(value, float):
            return (2, float(f"{value:.6g}"))
        return (2, repr(value) if isinstance(value, list) else value)

    return list(map(key, row))
