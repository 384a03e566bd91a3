import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import archive
from deskpulse.llm.archive import (
    archive_pages,
    archive_records,
    build_page_index,
    restore_records,
)
from deskpulse.llm.corpus import read_corpus
from deskpulse.llm.queries import web_archive_report
from deskpulse.llm.warc import parse_records, read_warc, write_warc
from tests.llm.support import get_executed_plan, table
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. LARGE_HTML is exactly 1,000 bytes and contains a fake WARC record boundary.
LARGE_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 10\r\n\r\n".ljust(998, "x") + "é"
SMALL_HTML = "y" * 999


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:   %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_duplicate_large_payloads_become_revisit_records_of_last_page(spark, tmp_path):
    rows = [
        (1, "http://a.example/", LARGE_HTML),
        (2, "http://a.example/ \r\nWARC-Type: forged", LARGE_HTML),
        (3, None, LARGE_HTML),
        (4, "http://b.example/", SMALL_HTML),
        (5, "http://b.example/", SMALL_HTML),
        (6, "http://c.example/é", None),
        (7, "", ""),
        (8, "http://d.example/", "z" * 3_000_000),
    ]
    archive_pages(
        table(spark, [*rows, rows[2], (None, None, LARGE_HTML)], PAGES_SCHEMA),
        f"{tmp_path}/archive",
    )
    write_warc(
        restore_records(spark, f"{tmp_path}/archive"),
        f"{tmp_path}/warc files",
        file_bytes=1_000,
    )
    index_df = build_page_index(read_warc(spark, f"{tmp_path}/warc files"))

    expected = []
    for page_id, _, html in [(None, None, LARGE_HTML), *rows]:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3) if page_id in (None, 1, 2) else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_tuples(index_df.drop("url")) == expected
    assert collect_sorted_tuples(index_df.filter("page_id IN (2, 3)"), "url") == [
        ("http://a.example/%20%0D%0AWARC-Type:%20forged",),
        ("urn:page:3",),
    ]
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    assert len(list(Path(tmp_path, "warc files").glob("*.warc.gz"))) > 1


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    response_headers = (
        b"WARC-Type: response\r\nX-Odd:\xff \r\nContent-Type: application/http\r\n"
    )
    records = [
        record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n"),
        record(response_headers, b"HTTP/1.0 200 OK\nA: 1\n\n\x00\x01\xfe"),
        record(response_headers, b"HTTP/1.1 200 OK\r\nA: 2\r\n\r\n\x00\x01\xfe"),
        *[record(b"WARC-Type: metadata\r\n", b"")] * 2,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive_records(read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    write_warc(
        restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out", file_bytes=1
    )
    assert sorted(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    ) == sorted(records)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2


@pytest.mark.parametrize(
    "content",
    [b"HTTP/1.1 200 OK\r\n\r\n", record(b"", b"abcdef")[:-6], b"WARC/1.1\r\nA: b"],
)
def test_malformed_warc_raises(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_verifies_digests_on_write_and_read(spark, tmp_path, monkeypatch):
    pages_df = table(spark, [(1, "u", "one"), (2, "u", "two")], PAGES_SCHEMA)
    archive_pages(pages_df, f"{tmp_path}/sound")
    shutil.copytree(
        tmp_path / "sound", tmp_path / "damaged", ignore=shutil.ignore_patterns("*.crc")
    )
    for file in (tmp_path / "damaged/payloads").glob("*.parquet"):
        payloads = pq.read_table(file)
        pq.write_table(
            payloads.set_column(1, "payload", [[b"one"] * len(payloads)]), file
        )
    with pytest.raises(Exception, match="has lost the payload"):
        restore_records(spark, f"{tmp_path}/damaged").collect()

    monkeypatch.setattr(archive, "_address", lambda payload: F.lit(b"same"))
    with pytest.raises(Exception, match="Different payloads"):
        archive_pages(pages_df, f"{tmp_path}/colliding")


def test_restore_shuffles_headers_but_not_payloads(spark, tmp_path, as_if_large):
    archive_pages(
        table(
            spark,
            [(page_id, "u", f"page {page_id}") for page_id in range(50)],
            PAGES_SCHEMA,
        ),
        f"{tmp_path}/it's 1%",
    )
    records_df = restore_records(spark, f"{tmp_path}/it's 1%")
    assert get_executed_plan(records_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_executed_plan(records_df)
    assert len(set(collect_sorted_tuples(records_df, "payload"))) == 50


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/archive")
    write_warc(restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/files")
    assert build_page_index(read_warc(spark, f"{tmp_path}/files")).count() == 0


def test_web_archive_report_matches_sample_payloads(spark, sample):
    payloads = {
        row.page_id: row.html.encode()
        for row in read_corpus(spark, sample, "pages").collect()
    }
    expected = sorted(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads.items()
    )
    assert (
        collect_sorted_tuples(
            web_archive_report(spark, sample),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
