"""Derive the status code and response for each logged request from its route's rules."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.payloads import json_object
from deskpulse.functions.times import start_of_hour
from deskpulse.plans.alerts.outbox import compose_alerts
from deskpulse.plans.documents.prompts import map_route_to_assistant_value
from deskpulse.plans.documents.questions import (
    answer_questions,
    validate_questions,
    read_questions,
)
from deskpulse.plans.gateway.requests import (
    BAD_REQUEST,
    BOT,
    NOT_FOUND,
    OK,
    GENERIC_ERROR_MESSAGE,
    PORTAL,
    SERVER_ERROR,
    deduplicate_requests,
    status_code,
)
from deskpulse.plans.headlines.searches import SUCCESS, check_searches
from deskpulse.plans.tickets.intake import check_tickets
from deskpulse.sources.tables import read_table

# Success messages returned to clients.
TICKET_CREATED = "Ticket created successfully!"
ALERT_SENT = "Alert broadcasted successfully!"
# Public routes never expose error details.
PUBLIC_ROUTES = (PORTAL, BOT)


def outcomes(requests: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one outcome per request to a known route. ``questions`` must be validated and include ``answer``."""

    def build_replies(df: DataFrame, **fields: Column) -> DataFrame:
        return df.select(
            "request_id",
            "route",
            "received_at",
            "error",
            json_object(**fields).alias("reply"),
        )

    tickets, alerts, searches = (
        deduplicate_requests(validate(requests))
        for validate in (check_tickets, compose_alerts, check_searches)
    )
    reply_dfs = [
        build_replies(
            tickets, message=F.lit(TICKET_CREATED), ticket_id=F.col("ticket_id")
        ),
        build_replies(
            alerts,
            success=F.lit(True),
            message=F.lit(ALERT_SENT),
            message_id=F.col("message_id"),
        ),
        build_replies(searches, status=F.lit(SUCCESS), company=F.col("company")),
        build_replies(questions, answer=F.col("answer")),
    ]
    route = F.col("route")
    status = F.col("status_code")
    error_body = json_object(
        error=F.when(route.isin(*PUBLIC_ROUTES), GENERIC_ERROR_MESSAGE).otherwise(
            F.col("error")
        )
    )
    not_found_body = map_route_to_assistant_value(
        lambda assistant: F.lit(json.dumps(assistant.not_found))
    )
    body = (
        F.when(status == OK, F.col("reply"))
        .when(status == NOT_FOUND, not_found_body)
        .otherwise(error_body)
    )
    gateway_code = F.when((route == PORTAL) & (status != OK), BAD_REQUEST).otherwise(
        status
    )
    return (
        reduce(DataFrame.unionByName, reply_dfs)
        .select("*", status_code())
        .withColumns({"gateway_code": gateway_code, "response_body": body})
        .drop("error", "reply")
    )


def request_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each logged request's status code, status after gateway validation and JSON response.

    Returns one row per request to a known route and writes no tables. The gateway responds with 400 to requests the
    portal would reject.
    """
    requests = read_table(spark, source, "api_requests")
    answered_df = answer_questions(
        read_questions(requests), read_table(spark, source, "parsed_documents")
    )
    return outcomes(requests, answered_df).drop("received_at")


def request_error_rates(spark: SparkSession, source: str) -> DataFrame:
    """Count successful, not-found and failed requests and compute the error rate per route and hour.

    Duplicate log rows are counted once; a retry with a new request ID is counted separately.
    """
    requests = read_table(spark, source, "api_requests")
    validated_df = validate_questions(
        read_questions(requests), read_table(spark, source, "parsed_documents")
    )
    status = F.col("status_code")
    return (
        outcomes(requests, validated_df.withColumn("answer", F.lit("")))
        .groupBy("route", start_of_hour(F.col("received_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == OK).alias("succeeded"),
            F.count_if(status == NOT_FOUND).alias("not_found"),
            F.count_if(status == SERVER_ERROR).alias("failed"),
            (F.count_if(status != OK) / F.count("*")).alias("error_rate"),
        )
    )
