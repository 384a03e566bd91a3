"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.rows import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "TWO  WORDS\n",
    "Ünï çödé 日本語 😀😀 İ\N{NO-BREAK SPACE}x\N{LINE SEPARATOR}y\x85z\x1c\x00end",
    "it's we'll 'tis don't. <|endoftext|> a<|endoftext|>b  <|endof text|>\n\n\nx \n y\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row size draw group position word ids value name fingerprint count hash kept head payload _salt".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 7)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice("       \n") for word in words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose collisions with internal column names."""
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, optionally followed by ``lang`` and ``source``."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        rows_with_defaults,
        "doc_id bigint, text string, lang string, source string",
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
