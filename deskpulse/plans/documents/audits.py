"""Audits the document store for missing documents, question coverage and answer grounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import words
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import evaluate_once, spread
from deskpulse.plans.documents.questions import read_questions
from deskpulse.plans.gateway.requests import BOT, COPILOT
from deskpulse.plans.responses.replies import ANSWER, extract_replies
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize_if_needed


def count_known_words(
    df: DataFrame, documents_df: DataFrame, text_col: str, spread_by: str
) -> DataFrame:
    """Add counts of the ``distinct_words`` in ``text_col`` and of those also found in its document (``known_words``).

    Rows with no matching ``document_id`` are dropped. ``known_words`` is null if the document has no text.
    """
    vocabulary = F.array_distinct(words("extracted_text"))
    vocabularies_df = spread(documents_df, costly=True).select(
        "document_id", vocabulary.alias("_known")
    )
    joined_df = lookup_join(
        materialize_if_needed(df),
        vocabularies_df,
        ["document_id"],
        spread_by,
        how="inner",
    )
    return evaluate_once(joined_df, _used=F.array_distinct(words(text_col))).select(
        *df.columns,
        F.array_size("_used").alias("distinct_words"),
        F.array_size(F.array_intersect("_known", "_used")).alias("known_words"),
    )


def question_missing_documents(spark: SparkSession, source: str) -> DataFrame:
    """List the document IDs that are referenced by questions but missing from the store.

    Returns one row per ID, exactly as it was sent. The counts sum to the number of 404 responses from both assistants.
    """
    return (
        read_questions(read_table(spark, source, "api_requests"))
        .filter(F.isnotnull("document_id"))
        .groupBy("document_id")
        .agg(
            F.count_if(F.col("route") == COPILOT).alias("copilot_questions"),
            F.count_if(F.col("route") == BOT).alias("bot_questions"),
            F.min("received_at").alias("first_asked"),
            F.max("received_at").alias("last_asked"),
        )
        .join(read_table(spark, source, "parsed_documents"), "document_id", "left_anti")
    )


def document_question_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the questions about each document, and how many of them have no word overlap with it.

    Returns one row per stored document, including those with no questions. A high ``fallback_rate`` indicates that
    the document does not cover what its readers ask.
    """
    documents_df = read_table(spark, source, "parsed_documents")
    question_counts_df = (
        read_questions(read_table(spark, source, "api_requests"))
        .groupBy("document_id", "question")
        .agg(F.count("*").alias("times"), F.max("received_at").alias("last_asked"))
    )
    known_words = F.col("known_words")
    times_asked = F.col("times")
    usage_df = (
        count_known_words(
            question_counts_df, documents_df, "question", spread_by="question"
        )
        .groupBy("document_id")
        .agg(
            F.sum(times_asked).alias("questions"),
            F.sum(F.when(known_words > 0, times_asked)).alias("answered"),
            F.sum(F.when(known_words == 0, times_asked)).alias("fallbacks"),
            F.max("last_asked").alias("last_asked"),
        )
    )
    count_cols = ["questions", "answered", "fallbacks"]
    fallback_rate = F.try_divide("fallbacks", F.col("answered") + F.col("fallbacks"))
    return (
        documents_df.join(usage_df, "document_id", "left")
        .fillna(0, count_cols)
        .select(
            "document_id",
            "filename",
            *count_cols,
            fallback_rate.alias("fallback_rate"),
            "last_asked",
        )
    )


def answer_grounding_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of distinct words in each logged model answer that appear in its source document.

    Returns one row per response. A low ``grounded_share`` suggests a hallucination.
    """
    answers_df = extract_replies(read_table(spark, source, "model_responses"), [ANSWER])
    answers_df = materialize_if_needed(
        answers_df.filter("usable").select("response_id", "request_id", "answer")
    )
    questions_df = read_questions(read_table(spark, source, "api_requests")).select(
        "request_id", "document_id"
    )
    joined_df = lookup_join(
        answers_df, questions_df, ["request_id"], spread_by="response_id", how="inner"
    )
    documents_df = read_table(spark, source, "parsed_documents").filter(
        F.isnotnull("extracted_text")
    )
    return count_known_words(
        joined_df, documents_df, "answer", spread_by="response_id"
    ).select(
        "response_id",
        "request_id",
        "document_id",
        F.col("distinct_words").alias("answer_words"),
        F.col("known_words").alias("grounded_words"),
        F.try_divide("known_words", "distinct_words").alias("grounded_share"),
    )
