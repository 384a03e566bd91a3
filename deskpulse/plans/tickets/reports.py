"""Ticket reports derived from the request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.lexicon import NEGATIVE_TERMS, POSITIVE_TERMS, term_count
from deskpulse.functions.times import MICROS_PER_SECOND, epoch_micros
from deskpulse.operators.ordered import with_trailing_aggregates, quantile_slices
from deskpulse.operators.rows import accepted
from deskpulse.plans.gateway.requests import PORTAL, TICKET, deduplicate_requests
from deskpulse.plans.tickets.intake import check_tickets, validate_tickets
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize


def parse_logged_tickets(requests: DataFrame) -> DataFrame:
    """Return one row per ticket, coalescing both routes' issue columns into ``issue``."""
    tickets = accepted(check_tickets(requests)).withColumn(
        "issue", F.coalesce("issue", "issue_description")
    )
    return deduplicate_requests(
        tickets.select(
            "request_id", "route", "received_at", "customer_name", "issue", "priority"
        )
    )


def find_duplicate_submissions(tickets: DataFrame, within_seconds: int) -> DataFrame:
    """Find tickets with the same route, customer and issue as a ticket at most ``within_seconds`` earlier."""
    # Issues can contain entire pasted logs, so shuffle a hash instead of the full text.
    content_hash = F.unhex(
        F.sha2(F.to_json(F.array("route", "customer_name", "issue")), 256)
    )
    submissions = materialize(
        tickets.dropna(subset=["customer_name", "issue"]).select(
            "request_id",
            epoch_micros(F.col("received_at")).alias("micros"),
            content_hash.alias("content"),
        )
    )
    order_cols = ["micros", "request_id"]
    lagged_df = with_trailing_aggregates(
        submissions,
        keys=["content"],
        slice_by=quantile_slices(submissions, *order_cols),
        order=order_cols,
        count=1,
        previous_request_id=F.last("request_id"),
        previous_micros=F.last("micros"),
    )
    gap_micros = F.col("micros") - F.col("previous_micros")
    duplicates = lagged_df.filter(gap_micros <= within_seconds * MICROS_PER_SECOND)
    return duplicates.select(
        "request_id", "previous_request_id", gap_micros.alias("gap_micros")
    )


def ticket_daily_volume(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets and distinct customers per day, route and priority.

    API tickets have a null priority and form their own group. Names and priorities are compared by exact string match.
    """
    return (
        parse_logged_tickets(read_table(spark, source, "api_requests"))
        .groupBy(F.to_date("received_at").alias("ticket_date"), "route", "priority")
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("customer_name").alias("customers"),
        )
    )


def ticket_customer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate tickets per customer: counts by route, first and last timestamps, and the latest issue.

    Returns one row per customer name, without normalization. Tickets with a null name are excluded.
    """
    return (
        parse_logged_tickets(read_table(spark, source, "api_requests"))
        .filter(F.isnotnull("customer_name"))
        .groupBy("customer_name")
        .agg(
            F.count_if(F.col("route") == TICKET).alias("api_tickets"),
            F.count_if(F.col("route") == PORTAL).alias("portal_tickets"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.max_by("issue", F.struct("received_at", "request_id")).alias(
                "latest_issue"
            ),
        )
    )


def ticket_double_submissions(
    spark: SparkSession, source: str, *, within_seconds: int = 600
) -> DataFrame:
    """Pair each duplicate ticket caused by a double click or retry with the previous matching ticket.

    Intake stores these as separate tickets. A duplicate has the same route, customer and issue as a ticket at most
    ``within_seconds`` earlier.
    """
    return find_duplicate_submissions(
        parse_logged_tickets(read_table(spark, source, "api_requests")), within_seconds
    )


def ticket_lexicon_sentiment(
    spark: SparkSession,
    source: str,
    *,
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> DataFrame:
    """Count the positive and negative terms in each ticket's issue. Counts are null if the client sent no text.

    ``score`` is the positive count minus the negative count, which helps prioritize the most dissatisfied customers.
    """
    validated_df, body = validate_tickets(read_table(spark, source, "api_requests"))
    term_counts = (
        accepted(validated_df)
        .withColumn("issue", body["issue"].string())
        .select(
            "request_id",
            "route",
            term_count(F.col("issue"), positive).alias("positive_terms"),
            term_count(F.col("issue"), negative).alias("negative_terms"),
        )
    )
    return deduplicate_requests(term_counts).withColumn(
        "score", F.col("positive_terms") - F.col("negative_terms")
    )
