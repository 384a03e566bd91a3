"""Validate individual and batched messages from the vitals and training queues.

Vitals messages require all four fields. Training fields are optional, but key fields must be non-empty strings when
present. Timestamps remain strings because they are keys: different representations of one instant are distinct keys.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.logic import all_of, any_of
from deskpulse.functions.payloads import Json, parse_object, parse_failure_reason
from deskpulse.operators.envelopes import RECORD_KEYS, unnest_records, with_records
from deskpulse.operators.rows import evaluate_once, refused, spread, with_json
from deskpulse.sinks.routing import write_validated
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

VITALS, TRAINING = "vitals", "training"

# Defaults for fields missing from a training message.
DEFAULT_ATHLETE = "Unknown"
DEFAULT_TIMESTAMP = "0000-00-00T00:00:00Z"
DEFAULT_ACTIVITY = "N/A"
DEFAULT_STATUS = "Processed"

# Non-nullable columns mapped to their source JSON fields, in validation order.
_VALIDATED_FIELDS = {
    VITALS: {
        "athlete_id": "athlete",
        "reading_ts": "timestamp",
        "hr": "hr",
        "pace": "pace",
    },
    TRAINING: {"athlete_id": "athlete", "training_ts": "timestamp"},
}
_KEY_FIELDS = ("athlete", "timestamp")


def extract_message_fields(body: Json, queue: str) -> dict[str, Column]:
    """Return column expressions for the fields of a ``queue`` message. Invalid fields evaluate to null."""
    athlete = body["athlete"]
    timestamp = body["timestamp"]
    if queue == VITALS:
        return {
            "athlete_id": athlete.key(),
            "reading_ts": timestamp.key(),
            "hr": body["hr"].number(),
            "pace": body["pace"].number(),
        }
    return {
        "athlete_id": F.when(athlete.is_absent(), DEFAULT_ATHLETE).otherwise(
            athlete.key()
        ),
        "training_ts": F.when(timestamp.is_absent(), DEFAULT_TIMESTAMP).otherwise(
            timestamp.key()
        ),
        "activity": body["activity"].text(DEFAULT_ACTIVITY),
        "status": body["status"].text(DEFAULT_STATUS),
    }


def validate_bodies(messages: DataFrame, queue: str) -> DataFrame:
    """Parse each ``body`` into columns, setting ``error`` and the failing ``field_name`` for invalid messages.

    The raw ``body`` is retained only for rejected rows.
    """
    df, body = with_json(messages, "body")
    fields = extract_message_fields(body, queue)
    required_columns = _VALIDATED_FIELDS[queue]
    is_invalid = body.is_absent() | any_of(map(F.isnull, required_columns))
    # Compute the error reason only for the first invalid field, to keep the code path for valid rows short.
    first_invalid_field = F.coalesce(
        *(F.when(F.isnull(column), name) for column, name in required_columns.items())
    )
    field_name = F.when(~body.is_absent(), first_invalid_field)
    field_value = Json(F.try_element_at(body.members(), F.col("field_name")))
    reason = (
        F.when(body.is_absent(), parse_failure_reason("body"))
        .when(field_value.is_absent(), "missing")
        .when(field_value.is_null(), "null")
        .when(field_value.is_string() & F.col("field_name").isin(*_KEY_FIELDS), "empty")
        .otherwise("wrong_type")
    )
    return (
        evaluate_once(df, **fields)
        .withColumn("field_name", field_name)
        .withColumns(
            {
                "error": F.when(is_invalid, reason),
                "body": F.when(is_invalid, F.col("body")),
            }
        )
        .select(*messages.columns, *fields, "error", "field_name")
    )


def validate_deliveries(messages: DataFrame, queue: str) -> DataFrame:
    """Apply `validate_bodies` to individual deliveries from ``queue``."""
    return validate_bodies(
        spread(messages.filter(F.col("queue_name") == queue)).drop("sender_id"), queue
    )


def explode_queue_batches(batches: DataFrame, queues: Collection[str]) -> DataFrame:
    """Explode batches from ``queues`` into one row per record, plus one ``envelope_error`` row per unreadable batch."""
    df, record = unnest_records(
        batches.filter(F.col("feed").isin(*queues)), keep_unreadable=True
    )
    return df.select(
        "envelope_id",
        "pos",
        "feed",
        record["messageId"].string().alias("message_ref"),
        record["attributes"]["SenderId"].string().alias("sender_id"),
        record["body"].string().alias("body"),
        "envelope_error",
        "payload",
    )


def validate_batches(batches: DataFrame, queue: str) -> DataFrame:
    """Apply `validate_bodies` to batches from ``queue``. An invalid record does not affect the rest of its batch."""
    validated = validate_bodies(
        explode_queue_batches(batches, [queue]).drop("message_ref", "sender_id"), queue
    )
    return _propagate_envelope_errors(validated)


def quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table for rejected individual deliveries."""
    schema = "seq bigint, message_id bigint, queue_name string, error string, field_name string, body string"
    return Table(spark, f"{output}/refused_deliveries", schema, keys=["seq"])


def refused_records(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table for rejected batch records. An unreadable batch has one row, with ``pos`` -1."""
    schema = "envelope_id bigint, pos int, feed string, error string, field_name string, body string"
    return Table(spark, f"{output}/refused_records", schema, keys=RECORD_KEYS)


def telemetry_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid deliveries in ``refused_deliveries``, with the rejection reason and the failing field.

    ``reason`` is ``malformed`` or, for the first invalid field, ``missing``, ``null``, ``wrong_type`` or ``empty``.
    """
    messages = read_table(spark, source, "telemetry_messages")
    validated = validate_deliveries(messages, VITALS).unionByName(
        validate_deliveries(messages, TRAINING), allowMissingColumns=True
    )
    quarantine = quarantine_table(spark, output or create_scratch_folder(spark))
    quarantine.insert_new(refused(validated))
    return quarantine.read().withColumnRenamed("error", "reason")


def record_batch_unnest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten queue batches into ``batch_messages``, with one row per message and its position in the batch.

    Bodies are passed through unparsed, and a retried batch appears again under its own ID. Unreadable batches are
    quarantined in ``refused_records``.
    """
    output = output or create_scratch_folder(spark)
    schema = "envelope_id bigint, pos int, feed string, message_ref string, sender_id string, body string"
    messages = Table(spark, f"{output}/batch_messages", schema, keys=RECORD_KEYS)
    records = explode_queue_batches(
        read_table(spark, source, "record_batches"), [TRAINING, VITALS]
    )
    unvalidated = records.withColumns(
        dict.fromkeys(["error", "field_name"], F.lit(None).cast("string"))
    )
    write_validated(
        _propagate_envelope_errors(unvalidated),
        messages.insert_new,
        refused_records(spark, output).insert_new,
    )
    return messages.read()


def batch_failure_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many valid records a consumer would write and lose by stopping at a batch's first invalid record.

    Returns one row per training or vitals batch, with an ``outcome`` of ``complete``, ``stopped`` or ``unreadable``.
    """

    def build_valid_mask(queue: str) -> Column:
        def is_valid(parsed: Column) -> Column:
            fields = extract_message_fields(Json(parsed), queue)
            return parsed.isNotNull() & all_of(
                fields[column].isNotNull() for column in _VALIDATED_FIELDS[queue]
            )

        return F.transform(
            F.transform(
                "records", lambda record: parse_object(Json(record)["body"].string())
            ),
            is_valid,
        )

    batches = with_records(
        read_table(spark, source, "record_batches").filter(
            F.col("feed").isin(TRAINING, VITALS)
        )
    )
    valid_mask = F.when(F.col("feed") == VITALS, build_valid_mask(VITALS)).otherwise(
        build_valid_mask(TRAINING)
    )
    first_invalid_pos = (
        F.nullif(F.array_position("good", False), F.lit(0)).cast("int") - 1
    )
    written_count = F.coalesce(first_invalid_pos, F.array_size("good"))
    outcome = (
        F.when(F.isnull("good"), "unreadable")
        .when(first_invalid_pos.isNull(), "complete")
        .otherwise("stopped")
    )
    return evaluate_once(batches, good=valid_mask).select(
        "envelope_id",
        "feed",
        outcome.alias("outcome"),
        F.array_size("good").alias("record_count"),
        first_invalid_pos.alias("first_bad_pos"),
        written_count.alias("written"),
        (F.array_size(F.array_remove("good", False)) - written_count).alias(
            "good_unreached"
        ),
    )


def _propagate_envelope_errors(records: DataFrame) -> DataFrame:
    error_columns = {
        "error": F.coalesce("envelope_error", "error"),
        "body": F.coalesce("payload", "body"),
    }
    return records.withColumns(error_columns).drop("envelope_error", "payload")
