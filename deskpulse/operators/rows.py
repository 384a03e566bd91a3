"""Row-level helpers for parsing and validation. All of them also support streaming DataFrames.

A validated DataFrame has an ``error`` column: null for valid rows and a short reason for rejected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskpulse.functions.payloads import Json, parse_object
from deskpulse.workspace import get_input_bytes

# Input splits are never smaller than Spark's minimum split size and, at worst, are as large as a Parquet row group.
MIN_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20
# Compressed input size that justifies a separate task when every row has to be parsed.
PARSE_TASK_BYTES = 128 * 2**10


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small constant DataFrame. Arrow data is embedded in the plan, so reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def spread(
    df: DataFrame, partition_cols: Sequence[str] = (), costly: bool = False
) -> DataFrame:
    """Repartition ``df``, by default on its first column, if it has too few input splits to use every core.

    Large inputs already have enough splits and are not shuffled. Medium-sized inputs are shuffled only if ``costly``
    is set, meaning that per-row processing is expensive enough to make an unnecessary shuffle negligible.
    """
    if df.isStreaming:
        return df
    input_bytes = get_input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // PARSE_TASK_BYTES
    )
    num_splits = 1 + input_bytes // (ROW_GROUP_BYTES if costly else MIN_SPLIT_BYTES)
    return (
        df.repartition(num_tasks, *(partition_cols or df.columns[:1]))
        if num_tasks >= 2 * num_splits
        else df
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    With ``withColumn``, Catalyst inlines an expression into every filter that uses it. It never pushes a filter
    through the generator that produces its input, so a single-row generator prevents this without changing the result.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(columns_struct)))


def with_json(df: DataFrame, json_col: Column | str) -> tuple[DataFrame, Json]:
    """Parse ``json_col`` once per row. Returns the DataFrame and the root JSON object, absent if there is none."""
    parsed = parse_object(F.col(json_col) if isinstance(json_col, str) else json_col)
    return evaluate_once(df.drop("parsed"), parsed=parsed), Json("parsed")


def with_error(df: DataFrame, error: Column, raw_col: str = "body") -> DataFrame:
    """Add ``error`` and set ``raw_col`` to null in valid rows, since only rejected rows need their raw input."""
    return evaluate_once(df, error=error).withColumn(
        raw_col, F.when(F.isnotnull("error"), F.col(raw_col))
    )


def null_if_rejected(**columns: Column) -> list[Column]:
    """Return ``columns`` aliased to their keyword names and set to null in rejected rows."""
    return [
        F.when(F.isnull("error"), column).alias(name)
        for name, column in columns.items()
    ]


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.where(F.isnull("error"))


def refused(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return df.where(F.isnotnull("error"))
