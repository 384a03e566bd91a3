"""Tests for the trained text classifiers. The feedback texts are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskpulse.models.text_classifier import TextClassifier
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.feedback.classifiers import CONFIDENCES
from deskpulse.plans.feedback.sentiment import feedback_sentiment
from deskpulse.plans.feedback.training import feedback_sentiment_model
from deskpulse.plans.tickets.priority import ticket_priority_model
from tests.edge_tables import records, make_upload_record
from tests.support import (
    START,
    body,
    data_folder,
    make_source,
    stored,
    collect_sorted_tuples,
)

LATE = datetime(2024, 1, 24)


@pytest.mark.parametrize(
    ("job", "report", "margin"),
    [
        (feedback_sentiment_model, "sentiment_accuracy", 0.3),
        (ticket_priority_model, "priority_accuracy", 0.2),
    ],
)
def test_held_out_accuracy_beats_majority_baseline_and_matches_confidence(
    spark, output, job, report, margin
):
    predictions = job(spark, data_folder("sf0.1"), output)
    [(test_count, accuracy, majority_baseline)] = stored(spark, output, report)
    assert test_count == predictions.filter("split = 'test'").count()
    assert accuracy >= majority_baseline + margin
    confidence = (
        "confidence"
        if "confidence" in predictions.columns
        else F.greatest(*CONFIDENCES)
    )
    assert predictions.filter("split = 'test'").agg(F.avg(confidence)).first()[
        0
    ] == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize("learned", [[], ["c"], ["b", "d"]])
def test_save_and_load_preserves_predictions_for_any_label_subset(
    spark, output, learned
):
    examples = [(f"all about {label}", label) for label in learned] + [
        ("other", None),
        ("", "unknown"),
    ]
    df = create_literal_df(spark, examples, "text string, label string")
    model = TextClassifier.fit(df, "text", "label", ["a", "b", "c", "d"])
    model.save(spark, output)
    predictions = model.predict(df, "text").collect()
    assert (
        TextClassifier.load(spark, output).predict(df, "text").collect() == predictions
    )
    assert [row.predicted for row in predictions[: len(learned)]] == learned
    assert all(sum(row.confidences) == pytest.approx(1) for row in predictions)
    assert learned or {(*row.confidences, row.predicted) for row in predictions} == {
        (0.25, 0.25, 0.25, 0.25, "a")
    }


def test_held_out_labels_do_not_leak_and_saved_model_can_replace_lexicon(
    spark, tmp_path
):
    predictions = []
    for held_out_label in ("MIXED", "NEUTRAL"):
        files = [
            (START, b"lovely", "POSITIVE"),
            (START, b"dreadful", "NEGATIVE"),
            (LATE, b"lovely", held_out_label),
        ]
        files += [
            (START, b"", "positive"),
            (START, b"\xff", "MIXED"),
            (START, None, None),
        ]
        source = make_source(
            tmp_path / held_out_label,
            feedback_objects=[
                (i, "main", str(i), *file) for i, file in enumerate(files)
            ],
            object_events=[
                (i, "feedback", START, records(make_upload_record(str(i))))
                for i in (1, 2, 4)
            ],
        )
        predictions.append(
            collect_sorted_tuples(
                feedback_sentiment_model(spark, source, f"{source}/output")
            )
        )
    assert predictions[0] == predictions[1]
    assert [row[1] for row in predictions[0]] == [
        "train",
        "train",
        "test",
        "unlabelled",
    ]
    sentiment_df = feedback_sentiment(
        spark, source, model=f"{source}/output/sentiment_model"
    )
    assert collect_sorted_tuples(sentiment_df, "envelope_id", "sentiment") == [
        (1, "NEGATIVE"),
        (2, "POSITIVE"),
        (4, None),
    ]


def test_accepts_custom_classifier_function(spark, edge_source):
    def classify_as_mixed(df):
        return df.withColumns(
            {"sentiment": F.lit("MIXED"), **dict.fromkeys(CONFIDENCES, F.lit(0.25))}
        )

    sentiment_df = feedback_sentiment(spark, edge_source, model=classify_as_mixed)
    assert collect_sorted_tuples(
        sentiment_df.select("sentiment", "neutral").distinct()
    ) == [(None, None), ("MIXED", 0.25)]


def test_only_customer_selected_portal_priorities_are_used_as_labels(spark, tmp_path):
    tickets = [
        ("portal", LATE, body(customer_name="Ann", issue="down", priority="High")),
        ("portal", START, body(customer_name="Ann", issue="down", priority="high")),
        ("portal", START, body(customer_name="Ann", issue="down")),
        ("ticket", START, body(issue="", priority="High")),
        ("portal", START, body(customer_name="Ann", issue=7, priority="High")),
        ("ticket", START, "{}"),
    ]
    source = make_source(
        tmp_path,
        api_requests=[
            (request_id, *ticket) for request_id, ticket in enumerate(tickets)
        ]
        * 2,
    )
    unlabelled = [
        (request_id, "unlabelled", None, "Normal", 0.25) for request_id in (1, 2, 3)
    ]
    assert collect_sorted_tuples(ticket_priority_model(spark, source)) == [
        (0, "test", "High", "Normal", 0.25),
        *unlabelled,
    ]
