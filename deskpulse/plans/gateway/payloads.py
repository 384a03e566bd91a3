"""Profile the JSON request bodies sent by clients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.payloads import Json
from deskpulse.operators.rows import spread, with_json
from deskpulse.plans.gateway.requests import (
    ALERT,
    ANALYZE,
    BOT,
    COPILOT,
    PORTAL,
    TICKET,
    filter_by_routes,
    deduplicate_requests,
)
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize_if_needed

EXPECTED_FIELDS = {
    TICKET: ("name", "issue"),
    PORTAL: ("customer_name", "issue", "priority"),
    ALERT: ("subject", "message"),
    COPILOT: ("document_id", "question"),
    BOT: ("document_id", "question"),
    ANALYZE: ("company",),
}


def extract_expected_fields(
    requests: DataFrame, route_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per request and field expected by its route, with the field's ``state`` and ``field_value``."""
    parsed_df, body = with_json(
        deduplicate_requests(spread(filter_by_routes(requests, route_fields))), "body"
    )
    field_names = F.coalesce(
        *(
            F.when(F.col("route") == route, F.lit(list(fields)))
            for route, fields in route_fields.items()
        )
    )
    fields = parsed_df.select(
        "request_id",
        F.isnull("body").alias("no_body"),
        body.members().alias("members"),
        "route",
    )
    fields = fields.withColumn("field_name", F.explode(field_names))
    field = Json(F.try_element_at("members", "field_name"))
    state = (
        F.when(F.col("no_body"), "no_body")
        .when(F.isnull("members"), "malformed")
        .when(field.is_absent(), "absent")
        .when(field.is_null(), "null")
        .when(field.is_string(), "string")
        .otherwise("other")
    )
    return fields.select(
        "request_id",
        "field_name",
        state.alias("state"),
        field.text().alias("field_value"),
    )


def profile_json_fields(requests: DataFrame) -> DataFrame:
    """Count JSON object bodies by route, top-level field and JSON type, with first and last seen timestamps."""
    parsed_df, body = with_json(deduplicate_requests(spread(requests)), "body")
    fields = parsed_df.filter(~body.is_absent()).select(
        "route",
        "received_at",
        F.posexplode_outer(body.members()).alias("pos", "member_name", "parsed"),
    )
    # Every request has exactly one first row, even for an empty object, so the same aggregation can count requests.
    counts = materialize_if_needed(
        fields.groupBy("route", "member_name", body.kind().alias("json_type")).agg(
            F.count("*").alias("requests"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first_rows"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    route_totals = counts.groupBy("route").agg(
        F.sum("first_rows").alias("route_requests")
    )
    share = (F.col("requests") / F.col("route_requests")).alias("share")
    return (
        counts.filter(F.isnotnull("member_name"))
        .join(route_totals, "route")
        .select(
            "route",
            "member_name",
            "json_type",
            "requests",
            share,
            "first_seen",
            "last_seen",
        )
    )


def json_body_scan(spark: SparkSession, source: str) -> DataFrame:
    """Classify each expected field as ``string``, ``other``, ``null``, ``absent``, ``malformed`` or ``no_body``.

    Returns one row per request and expected field. No defaults are applied, so values reflect what the client sent.
    """
    return extract_expected_fields(
        read_table(spark, source, "api_requests"), EXPECTED_FIELDS
    )


def payload_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and types sent to each route to detect schema drift in client payloads.

    Returns one row per route, top-level field and JSON type. ``share`` is a fraction of the route's JSON object bodies.
    """
    return profile_json_fields(read_table(spark, source, "api_requests"))
