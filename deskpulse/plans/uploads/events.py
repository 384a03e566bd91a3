"""Extracts S3 object locations from object-created events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.payloads import Json
from deskpulse.functions.text import form_decode
from deskpulse.operators.envelopes import unnest_records
from deskpulse.operators.rows import evaluate_once, spread, with_json
from deskpulse.sources.tables import read_table


def parse_first_event_records(events: DataFrame, consumer: str) -> DataFrame:
    """Return one row per event for ``consumer``, with the ``bucket_name`` and ``raw_key`` of its first record.

    Consumers process only that record. If it lacks a bucket or key, ``raw_key`` is null and ``payload`` is retained.
    """
    parsed_df, payload = with_json(
        spread(events.filter(F.col("consumer") == consumer)), "payload"
    )
    has_location = F.isnotnull("bucket_name") & F.isnotnull("raw_key")
    return evaluate_once(
        parsed_df, **_extract_s3_location(payload["Records"][0])
    ).select(
        "envelope_id",
        "bucket_name",
        F.when(has_location, F.col("raw_key")).alias("raw_key"),
        F.when(~has_location, F.col("payload")).alias("payload"),
    )


def explode_event_records(events: DataFrame) -> DataFrame:
    """Return one row per record that has an object location, with its raw and decoded keys and a ``handled`` flag."""
    exploded_df, record = unnest_records(events)
    return (
        evaluate_once(exploded_df, **_extract_s3_location(record))
        .dropna(subset=["bucket_name", "raw_key"])
        .select("envelope_id", "pos", "consumer", "bucket_name", "raw_key")
        .withColumns(
            {"decoded_key": form_decode("raw_key"), "handled": F.col("pos") == 0}
        )
    )


def object_event_scan(spark: SparkSession, source: str) -> DataFrame:
    """List every object referenced by an object-created event, including those in records that consumers skip.

    Returns one row per record, with its raw and decoded keys. Only an event's first record is marked ``handled``.
    """
    return explode_event_records(read_table(spark, source, "object_events"))


def _extract_s3_location(record: Json) -> dict[str, Column]:
    return {
        "bucket_name": record["s3"]["bucket"]["name"].string(),
        "raw_key": record["s3"]["object"]["key"].string(),
    }
