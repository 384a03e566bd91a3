"""Streaming jobs for the gateway request log. Requests are deduplicated no matter how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.payloads import json_object
from deskpulse.models.language import ModelLoader
from deskpulse.operators.joins import semi_join
from deskpulse.operators.rows import accepted, refused
from deskpulse.plans.alerts.outbox import (
    DEFAULT_TOPIC,
    compose_alerts,
    outbox_table,
    topic_folder,
)
from deskpulse.plans.documents.parsing import document_store
from deskpulse.plans.documents.prompts import ASSISTANTS
from deskpulse.plans.documents.questions import (
    answer_questions,
    answer_table,
    parse_questions,
)
from deskpulse.plans.gateway.requests import (
    ALERT,
    ANALYZE,
    filter_by_routes,
    deduplicate_requests,
    refused_requests,
    status_code,
)
from deskpulse.plans.headlines.pages import scored_pages
from deskpulse.plans.headlines.searches import SEARCH_URL, check_searches, search_url
from deskpulse.plans.headlines.sentiment import headline_reports, headline_rows
from deskpulse.plans.tickets.intake import TICKET_ROUTES, check_tickets, ticket_table
from deskpulse.sinks.routing import write_validated
from deskpulse.sinks.tables import Table
from deskpulse.streaming.lookups import Lookup
from deskpulse.streaming.runner import (
    BatchHandler,
    Trigger,
    run_deduplicated_stream,
    run_stream,
)
from deskpulse.streaming.totals import add_to_totals
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

_TOTALS_SCHEMA = "company string, requests bigint, headlines bigint, score_sum bigint, last_request_at timestamp_ntz"
_REPLY_SCHEMA = """
    request_id bigint, status_code int, company string, headline_count int,
    results array<struct<headline: string, score: int>>, response_body string
"""
_HEADLINE_SCHEMA = "request_id bigint, slot int, company string, headline string, sentiment_score double"


def stream_ticket_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert tickets as API and portal requests arrive.

    Ticket IDs match those assigned by the batch load. Writes to ``tickets`` and ``refused_requests``.
    """
    output = output or create_scratch_folder(spark)
    tickets = ticket_table(spark, output)
    handler = _make_batch_handler(check_tickets, output, tickets.upsert)
    run_stream(
        _read_request_stream(spark, source, TICKET_ROUTES, trigger),
        "ticket_intake",
        output,
        handler,
        trigger,
        [tickets],
    )
    return tickets.read().drop("route", "received_at")


def stream_alert_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Publish each incoming alert request to the topic's outbox exactly once.

    Published rows are immutable, and alerts already written by a batch load or an earlier stream are not republished.
    Rejected requests go to ``refused_requests``.
    """
    output = output or create_scratch_folder(spark)
    outbox = outbox_table(spark, output, topic)
    handler = _make_batch_handler(
        partial(compose_alerts, topic=topic), output, outbox.insert_new
    )
    run_stream(
        _read_request_stream(spark, source, [ALERT], trigger),
        topic_folder(topic),
        output,
        handler,
        trigger,
        [outbox],
    )
    return outbox.read()


def stream_question_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    store: str | None = None,
    model: ModelLoader | None = None,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Answer incoming staff and customer questions using the documents available at processing time.

    Reads the parsing job's document store in ``store`` (default: ``output``), falling back to ``parsed_documents`` if
    the store has not been written. Appends one result per question to ``answers``.
    """
    output = output or create_scratch_folder(spark)
    answers = answer_table(spark, output)
    fallback_lookup = Lookup(
        spark, source, "parsed_documents", f"{output}/lookups/answers", ["document_id"]
    )

    def get_documents(questions_df: DataFrame) -> DataFrame:
        documents = document_store(spark, source, store or output)
        if documents.is_written():
            return semi_join(
                documents.read(around=questions_df), questions_df, documents.keys
            )
        return fallback_lookup.rows_for(questions_df)

    def write_answers(batch_df: DataFrame, label: str) -> None:
        questions_df = materialize(batch_df)
        answers_df = answer_questions(questions_df, get_documents(questions_df), model)
        answers.append(answers_df.select("*", status_code()), label)

    requests_df = _read_request_stream(spark, source, ASSISTANTS, trigger)
    run_deduplicated_stream(
        requests_df,
        "question_answers",
        output,
        write_answers,
        trigger,
        key="request_id",
        parse=parse_questions,
    )
    return answers.read().drop("document_id", "error")


def stream_company_sentiment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    url_template: str = SEARCH_URL,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Maintain running totals of requests, headlines and scores per company in ``company_totals``."""
    output = output or create_scratch_folder(spark)
    totals = Table(spark, f"{output}/company_totals", _TOTALS_SCHEMA, keys=["company"])
    build_reports = _make_report_builder(
        spark, source, f"{output}/lookups/company_sentiment", url_template
    )

    def update_totals(batch_df: DataFrame, label: str) -> None:
        searches_df = materialize(batch_df)
        refused_requests(spark, output).upsert(refused(searches_df), label)
        measures = {
            "requests": (F.count("*"), F.sum),
            "headlines": (F.sum("headline_count"), F.sum),
            "score_sum": (F.sum("score_sum"), F.sum),
            "last_request_at": (F.max("received_at"), F.max),
        }
        add_to_totals(
            totals,
            build_reports(searches_df.filter(F.isnotnull("company"))),
            measures,
            label,
        )

    requests_df = _read_request_stream(spark, source, [ANALYZE], trigger)
    run_deduplicated_stream(
        requests_df,
        "company_sentiment",
        output,
        update_totals,
        trigger,
        key="request_id",
        parse=check_searches,
        compact=[totals],
    )
    mean_score = F.try_divide("score_sum", "headlines").alias("mean_score")
    return totals.read().select(
        "company", "requests", "headlines", "score_sum", mean_score, "last_request_at"
    )


def stream_headline_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    url_template: str = SEARCH_URL,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Respond to each incoming company request with its scored headlines, both as columns and as a JSON response body.

    Appends to ``headline_replies``, which it returns, and to ``scored_headlines``. Malformed requests get status 500
    and are written to ``refused_requests``.
    """
    output = output or create_scratch_folder(spark)
    replies = Table(
        spark, f"{output}/headline_replies", _REPLY_SCHEMA, keys=["request_id"]
    )
    headlines = Table(
        spark,
        f"{output}/scored_headlines",
        _HEADLINE_SCHEMA,
        keys=["request_id", "slot"],
    )
    build_reports = _make_report_builder(
        spark, source, f"{output}/lookups/headline_reports", url_template
    )
    response_body = json_object(
        status=F.col("status"),
        count=F.col("headline_count"),
        company=F.col("company"),
        results=F.col("results"),
    )

    def write_replies(batch_df: DataFrame, label: str) -> None:
        searches_df = materialize(batch_df)
        reports_df = materialize(build_reports(accepted(searches_df)))
        replies_df = reports_df.withColumn("response_body", response_body).unionByName(
            refused(searches_df), allowMissingColumns=True
        )
        run_concurrently(
            spark,
            lambda: replies.append(replies_df.select("*", status_code()), label),
            lambda: headlines.append(headline_rows(reports_df), label),
            lambda: refused_requests(spark, output).upsert(refused(searches_df), label),
        )

    requests_df = _read_request_stream(spark, source, [ANALYZE], trigger)
    run_deduplicated_stream(
        requests_df,
        "headline_reports",
        output,
        write_replies,
        trigger,
        key="request_id",
        parse=check_searches,
    )
    return replies.read()


def _make_report_builder(
    spark: SparkSession, source: str, lookup_folder: str, url_template: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that builds `headline_reports` for searches. Each page is parsed once across all batches."""
    page_lookup = Lookup(
        spark, source, "news_pages", lookup_folder, ["url"], prepare=scored_pages
    )

    def build_reports(searches_df: DataFrame) -> DataFrame:
        return headline_reports(
            searches_df,
            page_lookup.rows_for(searches_df.select(search_url(url_template))),
            url_template,
        )

    return build_reports


def _read_request_stream(
    spark: SparkSession, source: str, routes: Collection[str], trigger: Trigger
) -> DataFrame:
    return filter_by_routes(trigger.follow(spark, source, "api_requests"), routes)


def _make_batch_handler(
    validate: Callable[[DataFrame], DataFrame],
    output: str,
    write_accepted: BatchHandler,
) -> BatchHandler:
    """Build a handler for a target table that deduplicates requests by key, so the stream can be stateless."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quarantine = refused_requests(batch_df.sparkSession, output)
        write_validated(
            deduplicate_requests(validate(batch_df)),
            partial(write_accepted, label=label),
            partial(quarantine.upsert, label=label),
        )

    return process_batch
