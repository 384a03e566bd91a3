"""Tests for whole-file ingestion from directories. All contents, including invalid bytes, are synthetic."""

import io
import json
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from deskpulse.plans.feedback.text_files import decode_files, text_folder_scan
from deskpulse.sources.files import list_files, read_content, read_files
from deskpulse.streaming.uploads import stream_feedback_folder
from deskpulse.workspace import materialize
from tests.support import stop_at_write, stored, collect_sorted_tuples

EDGE_CASE_KEYS = [
    "a b+c.txt",
    "100%",
    "x%20y.TXT",
    "é/控え.md",
    "_first",
    "_dir/.dot",
    "a/b/c/d/e/f",
    "[a]{b}*",
    "k=v/_k=v",
]
EDGE_CASE_KEYS += [
    "12:30.gz",
    "12:30/note",
    "_metadata",
    "two\nlines",
    ".notes.crc",
    "report._COPYING_",
]


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_scan_reads_all_files_and_preserves_names(spark, tmp_path):
    texts = {**{key: f"\ufeff {key}\r\n" for key in EDGE_CASE_KEYS}, "empty": ""}
    files = {f"web/{key}": text.encode() for key, text in texts.items()}
    root = write_files(
        tmp_path / "in box 100%",
        {**files, "mail/bad": b"a\xff", "mail/skip.tmp": b"x", "loose": b"x"},
    )
    expected = [
        ("web", key, len(text.encode()), text, None) for key, text in texts.items()
    ]
    expected += [("mail", "bad", 2, None, "invalid_utf8"), ("", "loose", 1, "x", None)]
    assert collect_sorted_tuples(
        text_folder_scan(spark, root, exclude=r"\.tmp$")
    ) == sorted(expected)


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, tmp_path):
    root = write_files(tmp_path / "in", {"web/stays": b"a", "web/goes": b"b"})
    listing_df = materialize(list_files(spark, root))
    Path(root, "web/goes").unlink()
    decoded_df = decode_files(read_files(listing_df, root))
    assert collect_sorted_tuples(decoded_df, "object_key", "error") == [
        ("goes", "unreadable"),
        ("stays", None),
    ]


def test_stream_writes_one_result_per_file_across_restarts(spark, tmp_path, output):
    input_dir = tmp_path / "in box"
    root = write_files(
        input_dir,
        {
            **{f"web/{key}": b"profit" for key in EDGE_CASE_KEYS},
            "web/bad": b"\xff",
            "web/_bad": b"\xff",
        },
    )
    stream_feedback_folder(spark, root, output)
    write_files(
        input_dir, {"mail/_first": b"loss", "mail/old": b"new loss", "mail/empty": b""}
    )
    os.utime(input_dir / "mail/old", (1e9, 1e9))
    results_df = stream_feedback_folder(spark, root, output)

    expected = [("mail", "_first", "NEGATIVE"), ("mail", "old", "MIXED")]
    expected += [("web", key, "POSITIVE") for key in EDGE_CASE_KEYS]
    assert collect_sorted_tuples(
        results_df, "bucket_name", "original_file", "sentiment"
    ) == sorted(expected)
    assert stored(spark, output, "unreadable_files") == [
        ("web", "_bad"),
        ("web", "bad"),
    ]
    json_records = [
        json.loads(line)
        for file in Path(output, "folder_results").rglob("part-*.json")
        for line in file.open()
    ]
    assert len(json_records) == len(expected)
    assert all(
        set(record["scores"]) == {"Positive", "Negative", "Neutral", "Mixed"}
        for record in json_records
    )


def test_reuploaded_file_overwrites_result_after_stream_recovery(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in"
    root = write_files(input_dir, {"web/a": b"profit", "web/b": b"profit"})
    with stop_at_write("folder_results"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        stream_feedback_folder(spark, root, output)
    write_files(input_dir, {"web/c": b"profit"})
    stream_feedback_folder(spark, root, output)
    write_files(input_dir, {"web/a": b"layoff", "web/b": b"\xff"})
    results_df = stream_feedback_folder(spark, root, output)
    assert collect_sorted_tuples(results_df, "original_file", "sentiment") == [
        ("a", "NEGATIVE"),
        ("b", "POSITIVE"),
        ("c", "POSITIVE"),
    ]


def test_read_retries_transient_errors_and_raises_persistent_errors(monkeypatch):
    monkeypatch.setattr("deskpulse.sources.files.RETRY_DELAYS", (0, 0))
    throttle_error = OSError("slow down")
    assert (
        read_content(
            Mock(
                open_input_file=Mock(
                    side_effect=[throttle_error, throttle_error, io.BytesIO(b"x")]
                )
            ),
            "f",
        )
        == b"x"
    )
    with pytest.raises(OSError, match="slow down"):
        read_content(Mock(open_input_file=Mock(side_effect=throttle_error)), "f")
