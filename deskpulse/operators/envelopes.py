"""Event envelopes: JSON payloads of the form ``{"Records": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.payloads import Json, parse_failure_reason
from deskpulse.operators.rows import evaluate_once, spread, with_json

# Composite key that identifies a record and defines arrival order.
RECORD_KEYS = ["envelope_id", "pos"]
# Sentinel position for the row that represents an unreadable envelope.
ENVELOPE_LEVEL_POS = -1


def with_records(envelopes: DataFrame) -> DataFrame:
    """Add ``records``, an array of variants, and ``envelope_error``, the failure reason when ``records`` is null."""
    df, payload = with_json(spread(envelopes, costly=True), "payload")
    df = evaluate_once(df, records=payload["Records"].elements())
    reason = F.when(
        payload.is_absent(), parse_failure_reason("payload", "malformed_batch")
    ).otherwise("no_records")
    error = F.when(F.isnull("records"), reason)
    return df.select(*envelopes.columns, "records", error.alias("envelope_error"))


def unnest_records(
    envelopes: DataFrame, keep_unreadable: bool = False
) -> tuple[DataFrame, Json]:
    """Explode envelopes into one row per record with a 0-based ``pos``. Return the rows and the record's JSON root.

    With ``keep_unreadable``, an envelope without a records array also produces one row. Only these rows have an
    ``envelope_error`` and retain their ``payload``.
    """
    is_unreadable = F.isnotnull("envelope_error")
    df = with_records(envelopes).withColumn(
        "payload", F.when(is_unreadable, F.col("payload"))
    )
    df = df.select(
        *envelopes.columns,
        "envelope_error",
        F.posexplode_outer("records").alias("pos", "record"),
    )
    df = df.filter(F.isnotnull("pos") | (is_unreadable & F.lit(keep_unreadable)))
    return df.withColumn("pos", F.coalesce("pos", F.lit(ENVELOPE_LEVEL_POS))), Json(
        "record"
    )
