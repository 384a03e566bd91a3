"""Ingests ticket requests into the tickets table.

The API route accepts any JSON object and applies defaults for missing fields. The portal route rejects requests that
are missing the customer or the issue. Both routes write to the same table, each populating its own columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ids import stable_uuid
from deskpulse.functions.payloads import Json, parse_failure_reason
from deskpulse.operators.rows import accepted, null_if_rejected, with_error
from deskpulse.plans.gateway.requests import (
    PORTAL,
    TICKET,
    filter_by_routes,
    parse_requests,
    refused_requests,
    status_code,
    store_requests,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

TICKET_ROUTES = (TICKET, PORTAL)

# Default values for fields missing from the request.
DEFAULT_CUSTOMER = "Unknown"
DEFAULT_ISSUE = "No description"
DEFAULT_PRIORITY = "Normal"
NEW_STATUS = "Open"

_TICKET_SCHEMA = """
    request_id bigint, ticket_id string, route string, received_at timestamp_ntz, customer_name string,
    issue_description string, status string, issue string, priority string
"""


def ticket_table(spark: SparkSession, output: str) -> Table:
    """Return the tickets table shared by both routes."""
    return Table(spark, f"{output}/tickets", _TICKET_SCHEMA, keys=["ticket_id"])


def portal_error(body: Json) -> Column:
    """Return the portal validation error for ``body``, or null if it is valid. JSON null counts as present."""
    has_missing_field = body["customer_name"].is_absent() | body["issue"].is_absent()
    return F.when(body.is_absent(), parse_failure_reason("body")).when(
        has_missing_field, "missing_field"
    )


def extract_portal_fields(body: Json) -> dict[str, Column]:
    """Extract the ticket columns from a portal request body."""
    return {
        "customer_name": body["customer_name"].text(),
        "issue": body["issue"].text(),
        "priority": body["priority"].text(DEFAULT_PRIORITY),
    }


def extract_api_fields(body: Json) -> dict[str, Column]:
    """Extract the ticket columns from an API request body. Any status in the body is ignored."""
    return {
        "customer_name": body["name"].text(DEFAULT_CUSTOMER),
        "issue_description": body["issue"].text(DEFAULT_ISSUE),
        "status": F.lit(NEW_STATUS),
    }


def validate_tickets(
    requests: DataFrame, routes: Collection[str] = TICKET_ROUTES
) -> tuple[DataFrame, Json]:
    """Return the ticket requests with an ``error`` column, and the root of the parsed JSON body."""
    parsed_df, body = parse_requests(requests, routes)
    error = F.when(F.col("route") == PORTAL, portal_error(body)).when(
        body.is_absent(), parse_failure_reason("body")
    )
    return with_error(parsed_df, error), body


def check_tickets(
    requests: DataFrame, routes: Collection[str] = TICKET_ROUTES
) -> DataFrame:
    """Return each ticket request with either its ticket columns or its ``error``. Duplicates are retained."""
    validated_df, body = validate_tickets(requests, routes)
    api_cols = extract_api_fields(body)
    portal_cols = extract_portal_fields(body)
    is_api = F.col("route") == TICKET
    cols = {
        name: F.when(is_api, api_cols.get(name)).otherwise(portal_cols.get(name))
        for name in api_cols | portal_cols
    }
    ticket_cols = null_if_rejected(
        ticket_id=stable_uuid("ticket", "request_id"), **cols
    )
    return validated_df.select(
        "request_id", "route", "received_at", "error", "body", *ticket_cols
    )


def load_tickets(
    requests: DataFrame, output: str, routes: Collection[str] = TICKET_ROUTES
) -> DataFrame:
    """Upsert a batch into ``tickets`` and ``refused_requests``, and return their union filtered to ``routes``."""
    spark = requests.sparkSession
    table = ticket_table(spark, output)
    store_requests(check_tickets(requests, routes), output, table.upsert)
    result_df = table.read().unionByName(
        refused_requests(spark, output).read(), allowMissingColumns=True
    )
    return filter_by_routes(result_df, routes).drop("body")


def ticket_intake_lenient(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load API requests as open tickets, applying defaults for missing fields.

    A request is rejected only if its body is not a JSON object. Writes ``tickets`` and ``refused_requests``. Returns
    each request's outcome.
    """
    df = load_tickets(
        read_table(spark, source, "api_requests"),
        output or create_scratch_folder(spark),
        [TICKET],
    )
    return df.select(
        "request_id",
        status_code(),
        "ticket_id",
        "customer_name",
        "issue_description",
        "status",
    )


def ticket_intake_strict(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load portal submissions as tickets, requiring both a customer and an issue.

    Values are not trimmed or validated against an allowlist. Writes ``tickets`` and ``refused_requests``. Returns each
    request's outcome.
    """
    df = load_tickets(
        read_table(spark, source, "api_requests"),
        output or create_scratch_folder(spark),
        [PORTAL],
    )
    return df.select(
        "request_id",
        status_code(),
        "error",
        "ticket_id",
        "customer_name",
        "issue",
        "priority",
    )


def ticket_table_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert requests from both routes into the tickets table.

    Loads may overlap. Ticket IDs are derived from request IDs, so distinct requests with identical bodies create
    separate tickets, while reloading a request is idempotent. Returns the table contents.
    """
    df = load_tickets(
        read_table(spark, source, "api_requests"),
        output or create_scratch_folder(spark),
    )
    return accepted(df).drop("error")
