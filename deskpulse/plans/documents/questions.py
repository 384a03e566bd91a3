"""Answer each question from the stored document it references.

Documents are read from the document store in the ``store`` directory, which defaults to the job's ``output``. Until
parsing has written to the store, the ``parsed_documents`` input table is used instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.models.language import (
    ModelLoader,
    call_model,
    extract_answers,
    extract_best_sentence,
)
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import accepted, refused, spread
from deskpulse.plans.documents.parsing import document_parse, document_store, stored_id
from deskpulse.plans.documents.prompts import (
    ASSISTANTS,
    CUSTOMER_NOT_FOUND,
    STAFF_FALLBACK,
    map_route_to_assistant_value,
    with_prompts,
)
from deskpulse.plans.gateway.requests import (
    BOT,
    COPILOT,
    NOT_FOUND,
    OK,
    GENERIC_ERROR_MESSAGE,
    filter_by_routes,
    deduplicate_requests,
    parse_requests,
    status_code,
)
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import (
    materialize,
    materialize_if_needed,
    create_scratch_folder,
)

# Prompt placeholder for a missing or null question.
NO_QUESTION = "None"
# Requests with the same values in these columns get the same prompt.
PROMPT_KEYS = ["route", "document_id", "question"]


def answer_table(spark: SparkSession, output: str) -> Table:
    """Return the ``answers`` table, which holds one outcome per question request."""
    schema = "request_id bigint, route string, document_id string, status_code int, error string, answer string"
    return Table(spark, f"{output}/answers", schema, keys=["request_id"])


def parse_questions(
    requests: DataFrame, routes: Collection[str] = tuple(ASSISTANTS)
) -> DataFrame:
    """Parse question requests without deduplicating. ``document_id`` is null unless the body specifies one."""
    parsed_df, body = parse_requests(requests, routes)
    document_id = body["document_id"].key().alias("document_id")
    question = F.coalesce(body["question"].text(), F.lit(NO_QUESTION)).alias("question")
    return parsed_df.select("request_id", "route", "received_at", document_id, question)


def read_questions(
    requests: DataFrame, routes: Collection[str] = tuple(ASSISTANTS)
) -> DataFrame:
    """Parse question requests and deduplicate them by ``request_id``."""
    return deduplicate_requests(parse_questions(requests, routes))


def join_documents(
    questions: DataFrame, documents: DataFrame, spread_by: str = "request_id"
) -> DataFrame:
    """Join each question to its document's full ``extracted_text``, dropping questions with no document text."""
    texts = documents.filter(F.isnotnull("extracted_text")).select(
        "document_id", "extracted_text"
    )
    return lookup_join(
        materialize_if_needed(questions), texts, ["document_id"], spread_by, how="inner"
    )


def validate_questions(questions: DataFrame, documents: DataFrame) -> DataFrame:
    """Add an ``error`` column for unanswerable questions, without shuffling document text."""
    document_lookup = documents.select(
        "document_id", F.isnotnull("extracted_text").alias("has_text")
    )
    error = (
        F.when(F.isnull("document_id"), "no_document_id")
        .when(F.isnull("has_text"), "not_found")
        .when(~F.col("has_text"), "no_text")
    )
    joined_df = lookup_join(
        materialize_if_needed(questions),
        document_lookup,
        ["document_id"],
        spread_by="request_id",
    )
    return joined_df.select(*questions.columns, error.alias("error"))


def answer_questions(
    questions: DataFrame, documents: DataFrame, model: ModelLoader | None = None
) -> DataFrame:
    """Add an ``answer`` or ``error`` to each question. Without a ``model``, extract a sentence from the document.

    Questions are deduplicated on `PROMPT_KEYS` before inference, so the model answers each only once.
    """
    validated_df = materialize(validate_questions(questions, documents))
    if model is None:
        texts = documents.select("document_id", F.col("extracted_text").alias("text"))
        fallback = map_route_to_assistant_value(
            lambda assistant: F.lit(assistant.fallback)
        )
        extracted_df = extract_answers(
            accepted(validated_df), texts, "document_id", spread_by="request_id"
        )
        answered_df = extracted_df.withColumn("answer", F.coalesce("answer", fallback))
        return answered_df.unionByName(refused(validated_df), allowMissingColumns=True)
    distinct_df = materialize(accepted(validated_df).select(*PROMPT_KEYS).distinct())
    prompts = with_prompts(
        join_documents(
            spread(distinct_df, PROMPT_KEYS, costly=True),
            documents,
            spread_by="question",
        )
    )
    answers = call_model(prompts, model).select(*PROMPT_KEYS, "answer")
    joined_df = lookup_join(validated_df, answers, PROMPT_KEYS, spread_by="request_id")
    error = F.coalesce("error", F.when(F.isnull("answer"), "model_failed"))
    return joined_df.select(*questions.columns, error.alias("error"), "answer")


def store_answers(
    requests: DataFrame, documents: DataFrame, output: str, model: ModelLoader | None
) -> DataFrame:
    """Answer the questions in ``requests``, upsert the results into `answer_table` and return its contents."""
    answers = answer_table(requests.sparkSession, output)
    answers.upsert(
        answer_questions(read_questions(requests), documents, model).select(
            "*", status_code()
        )
    )
    return answers.read()


def copilot_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    store: str | None = None,
    model: ModelLoader | None = None,
) -> DataFrame:
    """Answer staff questions with ``model``, or by sentence extraction if none is given, and write to ``answers``.

    Returns one row per question: 200 with an answer, 404 for an unknown document, or 500 if the request has no
    document ID, the document has no text or the model fails.
    """
    return _answer_route(spark, source, output, store, COPILOT, model).drop(
        "route", "error"
    )


def customer_bot_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    store: str | None = None,
    model: ModelLoader | None = None,
) -> DataFrame:
    """Answer customer questions and write the results to ``answers``.

    Status codes match `copilot_answers`. If the document contains no answer, the reply is a fixed refusal message.
    Returns the customer-facing replies, which never include error details.
    """
    status = F.col("status_code")
    reply = (
        F.when(status == OK, F.col("answer"))
        .when(status == NOT_FOUND, CUSTOMER_NOT_FOUND)
        .otherwise(GENERIC_ERROR_MESSAGE)
    )
    return _answer_route(spark, source, output, store, BOT, model).select(
        "request_id", status, reply.alias("reply")
    )


def copilot_prompt_build(spark: SparkSession, source: str) -> DataFrame:
    """Build a batch inference prompt for every staff question that has a document.

    The prompt contains the instruction, the full document and the question, with no truncation or escaping.
    """
    return _build_prompts(spark, source, COPILOT).drop("system_prompt")


def guarded_prompt_build(spark: SparkSession, source: str) -> DataFrame:
    """Build a prompt and a separate system prompt for every customer question that has a document.

    The system prompt restricts answers to the document, forbids commitments and rejects role changes.
    """
    return _build_prompts(spark, source, BOT)


def document_parse_and_answer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    questions: str | None = None,
    store: str | None = None,
    model: ModelLoader | None = None,
) -> DataFrame:
    """Update the document store with new uploads, then answer staff and customer questions from it.

    Requests are read from the ``questions`` directory, which defaults to ``source``. Returns the ``answers`` table.
    """
    output = output or create_scratch_folder(spark)
    document_parse(spark, source, store or output)
    documents = document_store(spark, source, store or output).read()
    return store_answers(
        read_table(spark, questions or source, "api_requests"), documents, output, model
    )


def document_parse_and_ask(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    question: str = "How long is the refund period?",
    model: ModelLoader | None = None,
) -> DataFrame:
    """Update the document store, answer ``question`` from every document and overwrite ``document_answers``.

    Returns one row per document with text. Existing documents are identified by ``stored_id`` and newly parsed ones by
    ``envelope_id``. If ``model`` is given, it receives the staff prompt, and the answer is null where inference fails.
    """
    output = output or create_scratch_folder(spark)
    document_parse(spark, source, output)
    documents = spread(
        document_store(spark, source, output)
        .read()
        .filter(F.isnotnull("extracted_text")),
        costly=True,
    )
    answered_df = extract_best_sentence(
        documents, "extracted_text", F.lit(question), F.lit(STAFF_FALLBACK)
    )
    if model is not None:
        questions = answered_df.drop("answer").withColumns(
            {"route": F.lit(COPILOT), "question": F.lit(question)}
        )
        answered_df = call_model(with_prompts(questions), model)
    schema = "stored_id string, envelope_id bigint, filename string, shared_words int, answer string"
    answers = Table(spark, f"{output}/document_answers", schema)
    answers.replace(answered_df.select("*", stored_id()))
    return answers.read()


def _build_prompts(spark: SparkSession, source: str, route: str) -> DataFrame:
    questions = read_questions(read_table(spark, source, "api_requests"), [route])
    prompts = with_prompts(
        join_documents(questions, read_table(spark, source, "parsed_documents"))
    )
    return prompts.select(
        "request_id", "document_id", "system_prompt", "prompt", "temperature"
    )


def _answer_route(
    spark: SparkSession,
    source: str,
    output: str | None,
    store: str | None,
    route: str,
    model: ModelLoader | None,
) -> DataFrame:
    output = output or create_scratch_folder(spark)
    requests = filter_by_routes(read_table(spark, source, "api_requests"), [route])
    documents = document_store(spark, source, store or output).read()
    return filter_by_routes(store_answers(requests, documents, output, model), [route])
