"""Helpers shared by all routes: body parsing, status codes and the rejected requests table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.payloads import Json
from deskpulse.operators.rows import spread, with_json
from deskpulse.sinks.routing import Write, write_validated
from deskpulse.sinks.tables import Table

TICKET = "ticket"
PORTAL = "portal"
ALERT = "alert"
COPILOT = "copilot"
BOT = "bot"
ANALYZE = "analyze"
OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
SERVER_ERROR = 500
# Returned on public routes in place of error details.
GENERIC_ERROR_MESSAGE = "Internal Server Error"


def filter_by_routes(requests: DataFrame, routes: Collection[str]) -> DataFrame:
    """Return the requests sent to any of ``routes``."""
    return requests.filter(F.col("route").isin(*routes))


def parse_requests(
    requests: DataFrame, routes: Collection[str], body: Column | str = "body"
) -> tuple[DataFrame, Json]:
    """Return the requests for ``routes``, including duplicates, and the root of their parsed JSON body."""
    return with_json(spread(filter_by_routes(requests, routes)), body)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Call this after parsing so that only the required columns are shuffled."""
    return requests.dropDuplicates(["request_id"])


def status_code() -> Column:
    """Map the ``error`` column to an HTTP status code."""
    code = (
        F.when(F.isnull("error"), OK)
        .when(F.col("error") == "not_found", NOT_FOUND)
        .otherwise(SERVER_ERROR)
    )
    return code.alias("status_code")


def refused_requests(spark: SparkSession, output: str) -> Table:
    """Return the table of rejected requests, each with its error and raw body."""
    schema = "request_id bigint, route string, received_at timestamp_ntz, error string, body string"
    return Table(spark, f"{output}/refused_requests", schema, keys=["request_id"])


def store_requests(validated_df: DataFrame, output: str, write_accepted: Write) -> None:
    """Pass valid requests to ``write_accepted`` and insert the rest into `refused_requests`, deduplicating both."""
    rejected_table = refused_requests(validated_df.sparkSession, output)
    write_validated(
        validated_df,
        lambda df: write_accepted(deduplicate_requests(df)),
        lambda df: rejected_table.insert_new(deduplicate_requests(df)),
    )
