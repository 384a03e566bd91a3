"""Test column expressions against fixed cases and plain Python. Malformed JSON, keys and bytes are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.functions.ids import stable_uuid
from deskpulse.functions.numbers import floor_div, parse_decimal
from deskpulse.functions.payloads import Json, parse_object
from deskpulse.functions.text import (
    fill_template,
    form_decode,
    sentences,
    strict_utf8,
    strip,
    words,
)
from deskpulse.functions.times import at, parse_instant, start_of_hour
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.anomaly.alerts import with_alerts

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**62), 2**62) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=5,
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_literal_df(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


def assert_cases(apply, function, cases, data_type="string"):
    assert apply(function, list(cases), data_type) == list(cases.values())


def test_only_strict_json_objects_are_parsed(apply):
    invalid_inputs = [
        None,
        "",
        "{",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 01}',
        "{a: 1}",
        "[{}]",
        '"{}"',
        "null",
    ]
    cases = {
        **dict.fromkeys(invalid_inputs, True),
        "{}": False,
        '\r\n\t {"a": null}': False,
    }
    assert_cases(apply, lambda text: Json(parse_object(text)).is_absent(), cases)


def test_default_applies_only_to_missing_fields(apply):
    cases = {
        "{}": "none",
        '{"A": "x"}': "none",
        '{"a": null}': None,
        '{"a": ""}': "",
        '{"a": [1, "é"]}': '[1,"é"]',
    }
    assert_cases(apply, lambda text: Json(parse_object(text))["a"].text("none"), cases)


@few_examples
@given(values=st.lists(json_values, min_size=15, max_size=30))
def test_field_accessors_match_json_module(apply, values):
    def describe_field(text):
        field = Json(parse_object(text))["a"]
        return F.struct(
            field.kind(), field.string(), field.key(), field.number(), field.text()
        )

    json_types = {
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    results = apply(describe_field, [json.dumps({"a": value}) for value in values])
    for value, (json_type, string, key, number, text) in zip(values, results):
        assert json_type == json_types[type(value)]
        assert string == (value if json_type == "string" else None)
        assert key == (string or None)
        assert number == (float(value) if json_type == "number" else None)
        assert value == (text if json_type in ("string", "null") else json.loads(text))


@few_examples
@given(
    texts=st.lists(
        st.text(st.characters(categories=["Z", "Cc", "Cf", "Lu"])), min_size=30
    )
)
def test_strip_matches_python(apply, texts):
    assert apply(strip, texts) == [text.strip() for text in texts]


def test_form_decode_matches_python_on_malformed_escapes(apply):
    fragments = "% + a é 2 - %2B %25 %c3 %A9 %E2 %82 %AC %ED %A0 %80 %F0 %9F %F4 %90 %FF %C0 %E0".split()
    rng = random.Random(1)
    keys = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(5_000)]
    assert apply(form_decode, keys) == list(map(unquote_plus, keys))


def test_words_are_tokenized_before_lowercasing(apply):
    cases = {
        "It's a_b 3.5": ["it", "s", "a", "b", "3", "5"],
        "ΟΔΟΣ.İx 天気!": ["οδος", "İx".lower(), "天気"],
        "?": [],
    }
    assert_cases(apply, words, {**cases, None: None})


def test_sentences_split_only_on_whitespace_after_punctuation(apply):
    assert_cases(
        apply, sentences, {" A 3.5?\u00a0\tB!C. ": [" A 3.5?", "B!C.", ""], "": [""]}
    )


def test_strict_utf8_never_replaces_bytes(apply):
    cases = {
        b"\xef\xbb\xbf a\r\n": "\ufeff a\r\n",
        b"": "",
        b"\xff": None,
        b"\xc3": None,
        b"\xed\xa0\x80": None,
    }
    assert_cases(apply, strict_utf8, cases, "binary")


def test_template_values_are_not_interpreted(apply):
    assert_cases(
        apply,
        lambda value: fill_template("%s {{{name}}}", name=value),
        {"{name} $1": "%s {{name} $1}"},
    )


def test_parse_decimal_accepts_only_finite_decimal_strings(apply):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "",
        ".",
        "1e",
        "١",
    ]
    assert_cases(
        apply,
        parse_decimal,
        {"150": 150.0, "-7.500": -7.5, "+1E2": 100.0, **dict.fromkeys(invalid_inputs)},
    )


def test_floor_div_is_exact_for_negatives_and_beyond_double_precision(apply):
    values = [-11, -10, -1, 0, 9, 2**62 + 9]
    assert apply(lambda value: floor_div(value, 10), values, "bigint") == [
        value // 10 for value in values
    ]


def test_timestamp_parsing_and_truncation_match_python(apply):
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 3, 9) + timedelta(microseconds=rng.randrange(2 * 86_400 * 10**6))
        for _ in range(300)
    ]
    timezones = [
        timezone(timedelta(minutes=rng.randrange(-1_439, 1_440))) for _ in timestamps
    ]
    iso_strings = [
        ts.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()
        for ts, tz in zip(timestamps, timezones)
    ]
    assert apply(parse_instant, iso_strings) == timestamps
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert apply(start_of_hour, timestamps, "timestamp_ntz") == hours


def test_invalid_timestamps_parse_to_null(apply):
    invalid_inputs = [
        "0000-00-00T00:00:00Z",
        "2023-02-29T00:00:00Z",
        "2024-01-05T10:00:60Z",
        "2024-01-05 10:00:00Z",
    ]
    invalid_inputs += [
        "2024-01-05T10:00:00z",
        "2024-01-05T10:00:00+0200",
        "2024-01-05T10:00:00+24:00",
        "",
        None,
    ]
    assert_cases(apply, parse_instant, dict.fromkeys(invalid_inputs))


def test_timezone_aware_datetime_is_converted_to_utc(apply):
    assert apply(
        lambda _: at(datetime.fromisoformat("2024-01-05T12:00+02:00")), [""]
    ) == [datetime(2024, 1, 5, 10)]


def test_uuids_are_well_formed_and_differ_by_key_and_namespace(apply):
    ids = [
        apply(lambda value: stable_uuid(namespace, value), range(-50, 50), "bigint")
        for namespace in ("a", "b")
    ]
    assert len({*ids[0], *ids[1]}) == 200
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 5 for text in ids[0]
    )


def test_alerts_fire_above_threshold_and_use_shortest_score_format(spark):
    rng = random.Random(3)
    alert_scores = [
        2.0001,
        3.0,
        9_999_999.0,
        *(round(rng.uniform(2.1, 500), rng.randrange(1, 16)) for _ in range(5_000)),
    ]
    scores_df = create_literal_df(
        spark, zip([2.0, float("nan"), None, *alert_scores]), "score double"
    )
    expected = [
        (True, f"TACTICAL ALERT: Anomaly Detected! Score: {score}")
        for score in alert_scores
    ]
    assert [row[1:] for row in with_alerts(scores_df).collect()] == [
        (False, None)
    ] * 3 + expected
