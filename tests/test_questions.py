"""Tests for the document store and user-supplied language models, using synthetic questions and responses."""

import uuid

import pytest

from deskpulse.plans.documents.generation import generated_answers
from deskpulse.plans.documents.parsing import document_parse
from deskpulse.plans.documents.prompts import CUSTOMER_FALLBACK, CUSTOMER_SYSTEM_PROMPT
from deskpulse.plans.documents.questions import (
    copilot_answers,
    customer_bot_answers,
    document_parse_and_answer,
    document_parse_and_ask,
)
from deskpulse.sinks.tables import Table
from deskpulse.streaming.requests import stream_question_answers
from tests.edge_tables import records, make_upload_record
from tests.support import START, body, make_source, collect_sorted_tuples

DOCUMENTS = [
    ("doc", "doc.pdf", "Text {0} %s.", "Processed"),
    ("textless", None, None, None),
]


def make_recording_model(folder, fails_on):
    """Return a loader for a fake model that echoes its arguments.

    Each call writes a marker file so that calls can be counted across workers.
    """
    folder.mkdir()

    def load_model():
        def generate(system_prompt, prompt, temperature):
            question = prompt.split()[-1]
            (folder / f"{question}.{uuid.uuid4().hex}").touch()
            if question == fails_on:
                raise TimeoutError("no reply")
            return f"{system_prompt}|{prompt}|{temperature}"

        return generate

    return load_model


def calls(folder):
    return sorted(file.stem for file in folder.iterdir())


def make_question_source(folder, questions):
    requests = [
        (request_id, route, START, body(document_id=document_id, question=question))
        for request_id, (route, document_id, question) in enumerate(questions)
    ]
    return make_source(folder, api_requests=requests, parsed_documents=DOCUMENTS)


def test_model_is_called_once_per_valid_prompt_and_errors_are_masked(spark, tmp_path):
    questions = [
        ("doc", "why"),
        ("doc", "why"),
        ("doc", "slow"),
        ("gone", "a"),
        ("textless", "b"),
        (None, "c"),
    ]
    source = make_question_source(
        tmp_path / "source", [("bot", *pair) for pair in questions]
    )
    responses_df = customer_bot_answers(
        spark, source, model=make_recording_model(tmp_path / "calls", fails_on="slow")
    )
    answer = f"{CUSTOMER_SYSTEM_PROMPT}|Here is the document:\nText {{0}} %s.\n\nUser Question: why|0.0"
    server_error = (500, "Internal Server Error")
    expected = [
        (200, answer),
        (200, answer),
        server_error,
        (404, "Document not found."),
        server_error,
        server_error,
    ]
    assert [row[1:] for row in collect_sorted_tuples(responses_df)] == expected
    assert calls(tmp_path / "calls") == ["slow", "why"]
    assert CUSTOMER_FALLBACK in CUSTOMER_SYSTEM_PROMPT


def test_bulk_generation_retries_only_failed_calls(spark, tmp_path, output):
    source = make_question_source(
        tmp_path / "source",
        [("bot", "doc", "why"), ("copilot", "doc", "slow"), ("bot", "gone", "a")],
    )
    first_df = generated_answers(
        spark,
        source,
        output,
        model=make_recording_model(tmp_path / "first", fails_on="slow"),
    )
    assert collect_sorted_tuples(first_df, "request_id", "failure") == [
        (0, None),
        (1, "TimeoutError: no reply"),
    ]
    retry_df = generated_answers(
        spark,
        source,
        output,
        model=make_recording_model(tmp_path / "second", fails_on=None),
    )
    assert collect_sorted_tuples(retry_df, "request_id", "failure") == [
        (0, None),
        (1, None),
    ]
    assert calls(tmp_path / "second") == ["slow"]


def test_bulk_generation_resumes_after_interruption(
    spark, tmp_path, output, monkeypatch
):
    questions = [f"q{i:02}" for i in range(12)]
    source = make_question_source(
        tmp_path / "source", [("bot", "doc", question) for question in questions]
    )
    model = make_recording_model(tmp_path / "calls", fails_on=None)
    original_upsert = Table.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", upsert_then_fail)
        generated_answers(spark, source, output, model=model, calls_per_commit=6)
    assert 0 < len(calls(tmp_path / "calls")) < 12
    assert (
        generated_answers(
            spark, source, output, model=model, calls_per_commit=6
        ).count()
        == 12
    )
    assert calls(tmp_path / "calls") == questions


def test_copilot_and_bot_answer_from_new_upload_in_batch_and_streaming(spark, tmp_path):
    store = str(tmp_path / "store")
    upload_source = make_source(
        tmp_path / "uploads",
        object_events=[(1, "documents", START, records(make_upload_record("scan")))],
        ocr_blocks=[
            ("main", "scan", 0, 1, "LINE", "Hello. Refunds take a week.", 90.0)
        ],
    )
    payload = body(
        document_id=document_parse(spark, upload_source, store).first().document_id,
        question="refunds?",
    )
    source = make_source(
        tmp_path / "source",
        api_requests=[(1, "copilot", START, payload), (2, "bot", START, payload)],
    )
    copilot_row = (1, 200, "Refunds take a week.")
    bot_row = (2, 200, "Refunds take a week.")

    assert collect_sorted_tuples(
        copilot_answers(spark, source, store).drop("document_id")
    ) == [copilot_row]
    assert collect_sorted_tuples(customer_bot_answers(spark, source, store=store)) == [
        bot_row
    ]
    assert collect_sorted_tuples(
        stream_question_answers(spark, source, store=store).drop("route")
    ) == [copilot_row, bot_row]
    single_job_df = document_parse_and_answer(spark, upload_source, questions=source)
    assert collect_sorted_tuples(
        single_job_df, "request_id", "status_code", "answer"
    ) == [copilot_row, bot_row]


def test_document_parse_and_ask_uses_supplied_model(spark, tmp_path):
    model = make_recording_model(tmp_path / "calls", fails_on=None)
    (row,) = document_parse_and_ask(
        spark, make_question_source(tmp_path, []), question="why", model=model
    ).collect()
    assert "Text {0} %s." in row.answer and row.answer.endswith("|0.1")
    assert calls(tmp_path / "calls") == ["why"]
