"""Small input tables covering edge cases. All names and texts, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime

from tests.support import after, body

URL = "https://news.example/search?q="
# Falls in the spring-forward DST gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
INVALID_JSON_BODIES = [
    None,
    "",
    "{x",
    "{'name': 'A'}",
    "[1]",
    '[{"Records": []}]',
    "17",
    '"{}"',
    "null",
    '{"a": "cut',
]
EDGE_CASE_VALUES = [None, "", " ", 12, True, ["a", None], {"code": 7}]


def records(*items: object) -> str:
    return body(Records=items)


def make_upload_record(key: object, bucket: object = "main") -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def vitals(
    athlete: object, timestamp: object, hr: object = 150, pace: object = 6.5
) -> str:
    return body(athlete=athlete, timestamp=timestamp, hr=hr, pace=pace)


def change(
    event_name: object, timestamp: str, hr: object = None, pace: object = "7.500"
) -> dict:
    stream_record = {"Keys": {"AthleteID": {"S": "ann"}, "Timestamp": {"S": timestamp}}}
    if hr is not None:
        stream_record["NewImage"] = {
            "HR": hr if isinstance(hr, dict) else {"N": hr},
            "Pace": {"N": pace},
        }
    return {"eventName": event_name, "dynamodb": stream_record}


def page(*headlines: str) -> str:
    return "".join(
        f"<article><h3><a href=x>{headline}</a></h3></article>"
        for headline in headlines
    )


def _requests() -> list[tuple]:
    routes = ["ticket", "portal", "alert", "copilot", "bot", "analyze", "health"]
    requests = [
        (route, 0, payload)
        for route in routes
        for payload in [*INVALID_JSON_BODIES, "{}", ' \n{ "Issue" : 1, "a.b": [] }']
    ]
    for value in EDGE_CASE_VALUES:
        requests += [
            ("ticket", 5, body(name=value, issue=value, status="Closed")),
            (
                "portal",
                5,
                body(customer_name=value, issue="AGAINST loss loss", priority=value),
            ),
            ("alert", 5, body(subject=value)),
            ("alert", 5, body(message=value)),
            ("copilot", 5, body(document_id=value, question="Why?")),
            ("bot", 5, body(document_id="terms", question=value)),
            ("analyze", 5, body(company=value)),
        ]
    requests += [
        ("portal", 5, body(name="Ann", issue="x")),
        ("portal", 6, body(customer_name="Ann", issue=None)),
    ]
    requests += [
        ("ticket", seconds, body(name="Ann", issue="Stuck"))
        for seconds in (0, 0, 600, 1200.000001, 90_000)
    ]
    requests += [
        ("alert", seconds, body(subject="🔥" * 100 + str(seconds)))
        for seconds in (0, 300, 600.000001, 601)
    ]
    questions = ["How long is the REFUND period?", "café_menu?", "zebra", "days days"]
    document_ids = ["terms", "TERMS", "empty", "textless", "terms"]
    requests += [
        (route, 7, body(document_id=document_id, question=question))
        for route in ("copilot", "bot")
        for document_id in document_ids
        for question in questions
    ]
    companies = ("A & B", "Cee", "Dee", "cee")
    time_offsets = (-1, 0, 10, 15, 25, 86_400, 6 * 86_400, 7 * 86_400)
    requests += [
        ("analyze", seconds, body(company=company))
        for company in companies
        for seconds in time_offsets
    ]
    rows = [
        (10 * i - 500, route, after(seconds), payload)
        for i, (route, seconds, payload) in enumerate(requests)
    ]
    rows += [(9_001, "bot", after(9), body(document_id="terms"))]
    rows += [(9_002, "bot", after(9), body(document_id="textless"))]
    rows += [
        (9_003, "alert", DST_GAP_TIME, None),
        (9_004, "ticket", datetime(1969, 12, 31, 23, 30), "{}"),
    ]
    return rows + rows[::3]


def _attempts() -> list[tuple]:
    outcomes_by_message = {
        1: [True],
        2: [False, False],
        3: [False, None, True],
        4: [None, False, False],
        5: [False, False, False, True, False],
        6: [False, True, False, False],
        7: [None] * 3,
        8: [False] * 3,
        9: [False] * 3,
        10: [False] * 3,
        11: [False] * 3,
        12: [False] * 3,
        99: [False] * 3,
    }
    # Timestamps decrease with each delivery attempt, and some attempts predate their message.
    rows = [
        (
            1_000 * attempt + message_id,
            message_id,
            after(3_600 * (250 - attempt)),
            succeeded,
        )
        for message_id, outcomes in outcomes_by_message.items()
        for attempt, succeeded in enumerate(outcomes)
    ]
    return rows + rows[::2]


def _ticket_messages() -> list[tuple]:
    valid_body = body(customer_name=None, issue=[1])
    recent_time = datetime(2024, 1, 20)
    rows = [(message_id, recent_time, valid_body) for message_id in range(1, 7)]
    rows += [
        (7, recent_time, None),
        (8, recent_time, body(issue="é").ljust(262_144)),
        (9, recent_time, "é" * 131_072 + "x"),
        (10, datetime(2024, 1, 17), valid_body),
        (11, datetime(2024, 1, 17, 0, 0, 0, 1), "[]"),
        (12, datetime(2024, 1, 25, 0, 30), valid_body),
        (13, datetime(2024, 1, 30), valid_body),
        (14, datetime(2024, 1, 30, 0, 0, 1), valid_body),
        (15, datetime(2023, 12, 31, 12, 30), valid_body),
        (16, DST_GAP_TIME, valid_body),
    ]
    return rows + rows[::4]


def _telemetry_bodies() -> list[tuple[str, str | None]]:
    timestamps = [
        "2024-01-05T10:00:00Z",
        "2024-01-05T12:00:00+02:00",
        "2024-01-05T09:30:00.000-00:30",
        "2024-01-05T10:30:00Z",
        "2024-01-05T11:00:00.000001Z",
        "2024-01-05T23:50:00Z",
        "2024-01-06T00:10:00Z",
        "2024-03-10T02:30:00Z",
        "2024-02-30T10:00:00Z",
        "2024-01-05T24:00:00Z",
        "2024-01-05T10:00:00.1234567Z",
        "2024-01-05T10:00:00",
        "2024-01-05T10:00:00Z\n",
        "05/01/2024 10:00:00",
    ]
    messages = [
        ("vitals", vitals("ann", ts, 140 + i % 3)) for i, ts in enumerate(timestamps)
    ]
    messages += [
        ("vitals", vitals("ann", "rewritten", hr))
        for hr in (150, 150.0, 160, 150, -0.0, 0)
    ]
    messages += [
        ("vitals", vitals("ann", key, 120, 5)) for key in ("stored", "stored null")
    ]
    messages += [
        ("vitals", vitals("bob", f"2024-01-05T10:{minute:02}:00Z", 100.1))
        for minute in range(0, 54, 6)
    ]
    messages += [("vitals", vitals("bob", "2024-01-05T11:00:00Z", 100.3))]
    messages += [
        ("vitals", vitals("cy", f"2024-01-05T10:{n:02}:00Z", max(n, 5 ** (n - 32))))
        for n in range(40)
    ]
    for queue in ("vitals", "training", "other"):
        messages += [
            (queue, payload)
            for payload in [
                *INVALID_JSON_BODIES,
                "{}",
                body(athlete="ann", timestamp="t", hr=1e2, Pace=3),
            ]
        ]
        for value in EDGE_CASE_VALUES:
            messages += [
                (queue, vitals(*args))
                for args in [(value, "t"), ("dee", value), ("dee", "t", value, "6")]
            ]
    messages += [
        ("training", body(activity=activity, status=activity))
        for activity in ("run", [1], None)
    ]
    training_times = [
        "2024-01-05T08:00:00Z",
        "2024-01-05T09:00:00+01:00",
        "2024-01-05T23:50:00Z",
        "05/01/2024 10:00:00",
    ]
    return messages + [
        ("training", body(athlete="ann", timestamp=ts, activity=ts))
        for ts in training_times
    ]


def _telemetry() -> list[tuple]:
    messages = _telemetry_bodies()
    lags = (0, 60, 60.5, 3_600, 3_601, 100_000)
    rows = [
        (
            i**3 - 9,
            i,
            queue,
            None if i % 9 == 0 else "device",
            after(-lags[i % 6]),
            payload,
        )
        for i, (queue, payload) in enumerate(messages)
    ]
    early_rows = [
        (
            -20,
            -1,
            "vitals",
            "device",
            datetime(2024, 1, 1),
            vitals("ann", "rewritten", 1),
        )
    ]
    redelivered_rows = [
        (
            2**62 + message_id,
            message_id,
            "vitals",
            "device",
            DST_GAP_TIME,
            messages[2][1],
        )
        for message_id in (2, 73)
    ]
    return early_rows + rows + redelivered_rows


def _batches() -> list[tuple]:
    batches = [
        (feed, payload)
        for feed in ("vitals", "training", "changes")
        for payload in INVALID_JSON_BODIES
    ]
    for feed in ("vitals", "training", "changes"):
        batches += [
            (feed, payload)
            for payload in (
                "{}",
                body(Records={}),
                records(),
                records(None, {}, 3, {"body": {}}),
            )
        ]
    for feed in ("vitals", "training"):
        items = [
            {
                "messageId": str(i),
                "body": payload,
                "attributes": {"SenderId": "device" if i % 2 else 5},
            }
            for i, (queue, payload) in enumerate(_telemetry_bodies())
            if queue == feed
        ]
        batches += [
            (feed, records(*items[start : start + 7]))
            for start in [*range(0, len(items), 7), 14]
        ]
    hr_values = [
        "150",
        "-1.5e2",
        "+.5",
        "5.",
        "NaN",
        "1e999",
        " 1",
        "0x1",
        "1d",
        "",
        150,
        {"S": "150"},
        {"NULL": True},
    ]
    batches += [
        (
            "changes",
            records(*(change("INSERT", f"n{i}", hr) for i, hr in enumerate(hr_values))),
        ),
        (
            "changes",
            records(
                change("REMOVE", "stored"),
                change("REMOVE", "never"),
                change("MODIFY", "n0"),
            ),
        ),
        (
            "changes",
            records(
                change("REMOVE", "n1"),
                change("MODIFY", "n1", "99"),
                change("insert", "n2", "1"),
            ),
        ),
        (
            "changes",
            records(
                change("INSERT", "", "1"),
                change(7, "n3", "1"),
                change("REMOVE", "n3", "1"),
            ),
        ),
    ]
    return [
        (7 * i, feed, after(i), payload) for i, (feed, payload) in enumerate(batches)
    ]


def _events() -> list[tuple]:
    keys = "a+b%2Bc%C3%a9 100% 100%25 pages null-line long long gone x%2520y empty bytes".split()
    payloads = [
        *INVALID_JSON_BODIES,
        "{}",
        records(),
        records(make_upload_record(3)),
        records(make_upload_record("long", None), make_upload_record("second")),
    ]
    payloads += [records(make_upload_record(key)) for key in keys] + [
        records(make_upload_record("long", "other"), make_upload_record("100%"))
    ]
    rows = [
        (consumer, payload)
        for consumer in ("documents", "feedback")
        for payload in payloads
    ]
    return [
        (3 * i, consumer, after(i), payload)
        for i, (consumer, payload) in enumerate(rows)
    ]


def _blocks() -> list[tuple]:
    blocks_by_key = {
        "a b+cé": [
            ("PAGE", None),
            ("LINE", "\u00a0\ta"),
            ("WORD", "a"),
            ("LINE", ""),
            ("LINE", "b \u2003"),
        ],
        "100%": [
            ("LINE", "The refund."),
            ("LINE", "The refund."),
            ("line", "skipped"),
            ("LINE", "\u00a0"),
        ],
        "pages": [("PAGE", None)],
        "null-line": [("LINE", "a"), ("LINE", None)],
        "long": [
            ("WORD", "w") if 5 < i < 12 else ("LINE", f"Line {i}!") for i in range(20)
        ],
    }
    confidences = (79.9, 80.0, None, math.nan, math.inf, 99.0)
    rows = [
        ("main", key, 4_000 * i, 1, block_type, text, confidences[i % 6])
        for key, blocks in blocks_by_key.items()
        for i, (block_type, text) in enumerate(blocks)
    ]
    return [
        *reversed(rows),
        *rows[::2],
        ("other", "long", 0, None, "LINE", "Elsewhere", 50.0),
    ]


def _feedback() -> list[tuple]:
    files = [
        ("main", "a b+cé", "NEWS of Growth".encode(), "POSITIVE"),
        ("main", "100%", "\ufeffprofit, loss and a layoff\r\n".encode(), "MIXED"),
        ("main", "long", b"plain " * 20_000 + b"failure", "POSITIVE"),
        ("other", "long", b"said again", "positive"),
        ("main", "second", b"nothing", None),
        ("main", "empty", b"", "NEUTRAL"),
        ("main", "bytes", b"profit \xff", "NEGATIVE"),
        ("third", "_dir/.surrogate", b"\xed\xa0\x80", "NEGATIVE"),
        ("main", "x%20y", None, "NEGATIVE"),
    ]
    return [
        (i, *file[:2], after(i * 20_000), *file[2:]) for i, file in enumerate(files)
    ]


def _pages() -> list[tuple]:
    headline = "Profit surge despite lawsuit"
    other_headlines = [f"Story number {i} about a drop" for i in range(6)]
    truncated_html = "<script>'<h3>'</script><H3>Caf&eacute;&nbsp;gains <b>against</b> <!-- x -->news of AI"
    return [
        (1, URL + "A & B", after(0), page("Lost the tie for this moment")),
        (
            2,
            URL + "A & B",
            after(0),
            page(
                headline,
                headline,
                "\t" + "x" * 20,
                "y" * 21,
                headline.lower(),
                *other_headlines[:4],
            ),
        ),
        (3, URL + "A & B", after(15), None),
        (4, URL + "A & B", after(20), truncated_html),
        (5, URL + "Cee", after(-9e6), page(*other_headlines[3:5])),
        (6, URL + "Dee", after(0), page(*other_headlines[4:])),
        (7, URL + "None", after(0), page("A failure of nobody in particular")),
        (8, URL + "Amazon", after(0), "<nav><a>Not inside an article at all</a></nav>"),
        (9, URL, after(0), ""),
    ]


def _responses() -> list[tuple]:
    def make_answer_response(*texts: object) -> str:
        return body(output={"message": {"content": [{"text": text} for text in texts]}})

    def make_anomaly_response(*scores: object) -> str:
        return body(scores=[{"score": score} for score in scores])

    def make_ocr_response(*texts: object) -> str:
        return body(
            Blocks=[
                None,
                {"BlockType": "PAGE"},
                *({"BlockType": "LINE", "Text": text} for text in texts),
            ]
        )

    kinds = ("answer", "sentiment", "anomaly", "ocr")
    responses = [
        (kind, None, payload)
        for kind in kinds
        for payload in [*INVALID_JSON_BODIES, "{}"]
    ]
    responses += [
        ("answer", 9_001, make_answer_response(*texts))
        for texts in (["Refund REFUND zebras"], ["", "b"], [], [3], ["?!"])
    ]
    responses += [
        ("answer", request_id, make_answer_response("refund"))
        for request_id in (9_002, 9_003, 404, None)
    ]
    responses += [
        ("anomaly", None, make_anomaly_response(*scores))
        for scores in ([2.0], [2.0001], [3], ["NaN"], ["3"], [1, 9], [])
    ]
    responses += [
        (
            "sentiment",
            None,
            body(
                Sentiment=value,
                SentimentScore={"Positive": 1, "Negative": "0", "Mixed": 1e-9},
            ),
        )
        for value in ("MIXED", None)
    ]
    responses += [
        ("ocr", None, make_ocr_response(*texts))
        for texts in ([" a", "", "b\u00a0"], [], ["a", None], [5])
    ]
    responses += [
        ("ocr", None, json.dumps({"Blocks": "[]"})),
        ("other", None, make_anomaly_response(9)),
    ]
    rows = [
        (i, kind, after(i), request_id, payload)
        for i, (kind, request_id, payload) in enumerate(responses)
    ]
    return rows + rows[::2]


EDGE_TABLES = {
    "api_requests": _requests(),
    "ticket_messages": _ticket_messages(),
    "delivery_attempts": _attempts(),
    "object_events": _events(),
    "feedback_objects": _feedback(),
    "ocr_blocks": _blocks(),
    "parsed_documents": [
        (
            "terms",
            "terms.pdf",
            " Is it 3.5 days?\u00a0The refund period is long!\tNone. A Café menu. The days. ",
            None,
        ),
        ("empty", None, "", "Processed"),
        ("textless", "textless.pdf", None, "Processed"),
        ("unasked", "terms.pdf", "No ending", "Processed"),
    ],
    "news_pages": _pages(),
    "model_responses": _responses(),
    "telemetry_messages": _telemetry(),
    "record_batches": _batches(),
    "vitals_history": [
        ("ann", "stored", 120.0, 5.0),
        ("ann", "stored null", None, 5.0),
        ("ann", "2024-01-05T10:00:00.0Z", math.nan, 6.0),
        ("eve", "2023-12-05T10:00:00Z", math.nan, None),
        ("eve", "2023-12-05T11:00:00+01:00", math.nan, None),
        ("eve", "2023-12-06T10:00:00Z", math.inf, 4.0),
        ("eve", "2023-12-07T10:00:00Z", 90.0, None),
        *(("flat", f"p{pace}", 130.1, float(pace)) for pace in range(3)),
        *(("steady", f"h{hr}", float(hr), 6.1) for hr in range(3)),
        *(
            ("sloped", f"s{pace}", 200.0 - 9 * pace + pace % 2, float(pace))
            for pace in range(4, 9)
        ),
    ],
}
