"""Tests for query plan properties required to run at scale."""

import re

import pytest

from deskpulse.catalog import get_all_jobs
from deskpulse.plans.documents.questions import answer_questions, read_questions
from deskpulse.sources.tables import read_table
from tests.support import data_folder


@pytest.fixture
def plan(spark, capsys):
    def explain(job_name):
        get_all_jobs()[job_name](spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "json_body_scan",
        "ticket_daily_volume",
        "alert_bursts",
        "athlete_daily_vitals",
        "change_record_scan",
    ],
)
def test_payload_is_parsed_once_in_jvm(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1 and "Python" not in plan_text


def test_page_parsing_udf_is_evaluated_once(plan):
    assert plan("company_headline_catalog").count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["athlete_recent_history", "dead_letter_route"])
def test_partial_top_n_runs_before_shuffle(plan, name):
    assert "Partial" in plan(name)


def test_change_feed_shuffles_writes_and_history_once_each(plan, as_if_large):
    assert plan("vitals_change_feed").count(") Exchange") == 2


def test_change_feed_filters_history_to_written_keys_before_shuffle(plan, as_if_large):
    operators = " ".join(re.findall(r"(?m)^\(\d+\) (\w+)", plan("vitals_change_feed")))
    assert re.search(
        r"Scan (Filter )?ArrowEvalPython Filter (Project )*Exchange", operators
    )


def test_document_text_is_not_joined_to_questions(
    spark, as_if_large, edge_source, capsys
):
    questions_df = read_questions(read_table(spark, edge_source, "api_requests"))
    answer_questions(
        questions_df, read_table(spark, edge_source, "parsed_documents")
    ).explain("formatted")
    assert re.findall(r"Join type: (\w+)", capsys.readouterr().out) == ["LeftSemi"]


def test_receive_log_is_scanned_and_deduplicated_once(spark, edge_source, capsys):
    states_df = get_all_jobs()["dead_letter_route"](spark, edge_source)
    states_df.collect()
    states_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
