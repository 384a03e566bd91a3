import random
import re
from collections import defaultdict

import duckdb
import pytest

from deskpulse.llm import exact_dedup
from deskpulse.llm.corpus import document_key, filter_kept_documents, written
from deskpulse.llm.exact_dedup import find_exact_duplicates
from deskpulse.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    sha256,
)
from tests.support import assert_matches_sql, collect_sorted_tuples

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_report(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            sha256(normalized_text),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    )


def short_texts():
    """Generate texts from a small alphabet so many are duplicates, prefixes or block permutations of each other."""
    rng = random.Random(5)
    return [
        *EDGE_CASE_TEXTS[:7],
        *("".join(rng.choices("aaaa😀 ", k=rng.randrange(14))) for _ in range(400)),
    ]


@pytest.mark.parametrize("buckets", [1, 2**24])
def test_groups_match_brute_force_for_any_bucket_count(spark, monkeypatch, buckets):
    monkeypatch.setattr(exact_dedup, "SORT_BUCKETS", buckets)
    texts = short_texts()
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, enumerate(texts)), block_chars=2),
        *COLUMNS,
    ) == reference_report(texts)


def test_compares_long_texts_in_full(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        long_text,
        long_text.replace(" ", "\t "),
        long_text + "x",
        "x" + long_text,
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), block_chars=65_536
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == reference_report(texts)


def test_identities_are_independent_of_hot_key_detection(spark, monkeypatch):
    docs_df = documents(spark, enumerate(short_texts()))
    rows_with_hot_keys = collect_sorted_tuples(
        find_exact_duplicates(docs_df, block_chars=7), "doc_id", "identity"
    )
    monkeypatch.setattr(exact_dedup, "hot_keys", lambda df, keys: {})
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(docs_df.repartition(2), block_chars=7),
            "doc_id",
            "identity",
        )
        == rows_with_hot_keys
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs_df = documents(
        spark, [(None, "ab"), (4, "ab"), (4, "ab"), (4, "cd"), (None, "e f"), (1, "ef")]
    )
    result_df = find_exact_duplicates(docs_df)
    assert collect_sorted_tuples(result_df.filter("kept"), "doc_id", "group_size") == [
        (None, 2),
        (4, 1),
        (4, 2),
    ]
    assert collect_sorted_tuples(
        filter_kept_documents(docs_df, result_df), "doc_id", "text"
    ) == [(None, "e f"), (4, "ab"), (4, "cd")]


def test_filter_kept_documents_shuffles_documents_once(spark, sample, as_if_large):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    keep_flags_df = written(
        docs_df.select(document_key().alias("key"), (docs_df.doc_id < 9).alias("kept"))
    )
    assert (
        get_executed_plan(filter_kept_documents(docs_df, keep_flags_df)).count(
            "Exchange"
        )
        == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_duplicate_report_matches_reference_sql_on_sample(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    assert_matches_sql(
        exact_duplicate_report(spark, sample), connection, EXACT_DUPLICATES_SQL
    )
