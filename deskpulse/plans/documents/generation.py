"""Batch inference with a user-supplied language model whose calls are slow or billed and must not be repeated."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import SENTENCE_BREAK
from deskpulse.models.language import LanguageModel, ModelLoader, call_model
from deskpulse.operators.joins import lookup_join
from deskpulse.plans.documents.parsing import document_store
from deskpulse.plans.documents.prompts import ASSISTANTS, with_prompts
from deskpulse.plans.documents.questions import (
    PROMPT_KEYS,
    read_questions,
    join_documents,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import (
    materialize,
    materialize_if_needed,
    create_scratch_folder,
)


def load_quoting_model() -> LanguageModel:
    """Return a stub model for dry runs that uses only the prompt and quotes the sentence best matching the question."""
    assistants_by_system_prompt = {
        assistant.system_prompt: assistant for assistant in ASSISTANTS.values()
    }

    def tokenize(text: str) -> set[str]:
        return set(map(str.lower, re.findall(r"[^\W_]+", text)))

    def generate_answer(
        system_prompt: str | None, prompt: str, temperature: float
    ) -> str:
        assistant = assistants_by_system_prompt[system_prompt]
        prefix, separator, suffix = re.split(r"\{\w+\}", assistant.template)
        document, _, question = (
            prompt.removeprefix(prefix).removesuffix(suffix).rpartition(separator)
        )
        question_words = tokenize(question)
        best_match = max(
            re.split(SENTENCE_BREAK, document),
            key=lambda sentence: len(question_words & tokenize(sentence)),
        )
        return (
            best_match if question_words & tokenize(best_match) else assistant.fallback
        )

    return generate_answer


def call_log(spark: SparkSession, output: str) -> Table:
    """Return the table holding the latest model call result for each distinct prompt."""
    schema = "route string, document_id string, question string, answer string, failure string"
    return Table(spark, f"{output}/model_calls", schema, keys=PROMPT_KEYS)


def generate_missing_answers(
    questions_df: DataFrame,
    documents_df: DataFrame,
    calls_table: Table,
    model: ModelLoader,
    calls_per_commit: int,
) -> None:
    """Call ``model`` once for each distinct prompt with no answer in ``calls_table``, including earlier failures.

    Results are committed in batches of about ``calls_per_commit``, so an interruption loses at most one batch.
    """
    completed_df = calls_table.read().filter(F.isnull("failure"))
    unanswered_df = materialize(
        questions_df.select(*PROMPT_KEYS)
        .distinct()
        .join(completed_df, PROMPT_KEYS, "left_anti")
    )
    num_batches = max(math.ceil(unanswered_df.count() / calls_per_commit), 1)
    pending_df = join_documents(unanswered_df, documents_df, spread_by="question")
    pending_df = pending_df.withColumn(
        "part", F.pmod(F.xxhash64(*PROMPT_KEYS), F.lit(num_batches))
    )
    if num_batches > 1:
        pending_df = materialize(
            pending_df.hint("rebalance", "part"), partition_by="part"
        )
    num_tasks = questions_df.sparkSession.sparkContext.defaultParallelism
    for batch_index in range(num_batches):
        prompts_df = with_prompts(
            pending_df.filter(F.col("part") == batch_index).repartition(
                num_tasks, *PROMPT_KEYS
            )
        )
        calls_table.upsert(call_model(prompts_df, model))


def generated_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    store: str | None = None,
    model: ModelLoader = load_quoting_model,
    calls_per_commit: int = 1_000_000,
) -> DataFrame:
    """Run a language model over all staff and customer prompts, resuming from any previous run in ``output``.

    Returns the answer or failure for each question whose document is in ``store``, which defaults to ``output``.
    """
    questions_df = materialize_if_needed(
        read_questions(read_table(spark, source, "api_requests"))
    )
    output = output or create_scratch_folder(spark)
    calls_table = call_log(spark, output)
    documents_df = document_store(spark, source, store or output).read()
    generate_missing_answers(
        questions_df, documents_df, calls_table, model, calls_per_commit
    )
    answers_df = lookup_join(
        questions_df,
        calls_table.read(),
        PROMPT_KEYS,
        spread_by="request_id",
        how="inner",
    )
    return answers_df.select("request_id", "route", "document_id", "answer", "failure")
