"""Parse raw responses from hosted answer, sentiment, anomaly and OCR models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.logic import any_of
from deskpulse.functions.payloads import Json
from deskpulse.functions.text import strip
from deskpulse.operators.rows import (
    evaluate_once,
    null_if_rejected,
    spread,
    with_error,
    with_json,
)
from deskpulse.sources.tables import read_table

ANSWER = "answer"
SENTIMENT = "sentiment"
ANOMALY = "anomaly"
OCR = "ocr"
_REQUIRED_COLUMNS = {ANSWER: "answer", SENTIMENT: "sentiment", ANOMALY: "score"}


def extract_replies(
    responses: DataFrame, kinds: Collection[str] = (ANSWER, SENTIMENT, ANOMALY)
) -> DataFrame:
    """Parse responses of the given ``kinds`` into typed columns, deduplicated by ``response_id``.

    A response is ``usable`` if the required column for its kind is not null.
    """
    df, body = with_json(spread(responses.filter(F.col("kind").isin(*kinds))), "body")
    sentiment_labels = ("Positive", "Negative", "Neutral", "Mixed")
    fields = {
        ANSWER: {"answer": body["output"]["message"]["content"][0]["text"].string()},
        SENTIMENT: {
            "sentiment": body["Sentiment"].string(),
            **{
                label.lower(): body["SentimentScore"][label].number()
                for label in sentiment_labels
            },
        },
        ANOMALY: {"score": body["scores"][0]["score"].number()},
    }
    columns = {
        name: F.when(F.col("kind") == kind, value)
        for kind in kinds
        for name, value in fields[kind].items()
    }
    is_usable = any_of(F.isnotnull(_REQUIRED_COLUMNS[kind]) for kind in kinds)
    return (
        df.withColumns(columns)
        .dropDuplicates(["response_id"])
        .select(
            "response_id",
            "kind",
            "responded_at",
            "request_id",
            is_usable.alias("usable"),
            *columns,
        )
    )


def parse_ocr_replies(responses: DataFrame) -> DataFrame:
    """Return one row per OCR response, with either its concatenated text lines or an ``error``."""
    df, body = with_json(spread(responses.filter(F.col("kind") == OCR)), "body")
    line_blocks = F.filter(
        "blocks", lambda block: Json(block)["BlockType"].text() == "LINE"
    )
    df = evaluate_once(df, blocks=body["Blocks"].elements())
    df = evaluate_once(
        df, lines=F.transform(line_blocks, lambda block: Json(block)["Text"].string())
    )
    error = F.when(F.isnull("blocks"), "malformed").when(
        F.exists("lines", lambda line: line.isNull()), "bad_block"
    )
    ocr_columns = null_if_rejected(
        block_count=F.array_size("blocks"),
        line_count=F.array_size("lines"),
        extracted_text=strip(F.array_join("lines", " ")),
    )
    return (
        with_error(df, error)
        .select("response_id", "error", *ocr_columns)
        .dropDuplicates(["response_id"])
    )


def model_response_extract(spark: SparkSession, source: str) -> DataFrame:
    """Parse logged answer, sentiment and anomaly responses into typed columns and flag unusable ones.

    Returns one row per response. Values of the wrong JSON type become null, and only the first element of each array
    is read.
    """
    return extract_replies(read_table(spark, source, "model_responses")).drop(
        "responded_at", "request_id"
    )


def ocr_response_stitch(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate the text lines of each logged OCR response.

    Returns one row per response. ``error`` is ``malformed`` if there is no block array, or ``bad_block`` if a line has
    no text.
    """
    return parse_ocr_replies(read_table(spark, source, "model_responses"))
