import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from deskpulse.llm import simhash
from deskpulse.llm.corpus import filter_kept_documents
from deskpulse.llm.queries import near_duplicate_report
from deskpulse.llm.simhash import (
    find_close_pairs,
    find_near_duplicates,
    find_spanning_edges,
)
from deskpulse.operators.rows import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_report(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    return [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(fingerprints)
    ]


def make_clustered_fingerprints(count):
    """Generate fingerprints by flipping a few bits of earlier ones, producing chains, cliques and near misses."""
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted({value - 2**63 for value in fingerprints})


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    base = generate_text(1, 1_500)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(2, 20_000),
                *(base + generate_text(seed, seed % 7) for seed in range(25)),
            ]
        )
    )
    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts.items())).drop("key")
    )
    assert [
        (doc_id, f"{value % 2**64:016x}", *rest) for doc_id, value, *rest in actual
    ] == reference_report(texts)


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 1_000), (1, 3), (2, 1_000), (2, 3), (3, 20)]
)
def test_spanning_edges_preserve_connected_components_even_with_split_cells(
    spark, max_distance, cell_size
):
    fingerprints = make_clustered_fingerprints(600)
    df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert find_connected_components(
        fingerprints, find_spanning_edges(df, max_distance, cell_size).collect()
    ) == find_connected_components(fingerprints, close_pairs)


def test_count_filter_finds_each_close_pair_once_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(simhash, "MEETINGS_PER_STEP", 500)
    fingerprints = make_clustered_fingerprints(300)
    batches = list(
        find_close_pairs(
            np.array(fingerprints),
            np.zeros(len(fingerprints), np.int64),
            np.array([0]),
            2,
        )
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert len(batches) > 10
    assert (
        sorted(pair for left, right in batches for pair in zip(left, right)) == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (5, "A b  c"),
        (5, "A b  c"),
        (9, "a b c"),
        (None, "x y z"),
        (None, "x y z"),
        (5, "other"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = filter_kept_documents(docs, find_near_duplicates(docs))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "x y z"),
        (5, "A b  c"),
        (5, "other"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_report_on_sample_data(spark, sample, sample_texts):
    assert collect_sorted_tuples(
        near_duplicate_report(spark, sample)
    ) == reference_report(sample_texts)
