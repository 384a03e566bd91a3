import random
from collections import Counter

import pytest

from deskpulse.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
    sample_mix,
)
from deskpulse.llm.queries import source_mix_report
from deskpulse.operators.rows import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_tuples

BUDGETS = [0.1, 0.5, 1.0, 2.0, 9.0]
WEIGHTS = {"B": 1, "a": 2, "blank": 3, "hot": 1, "tiny": 2, "é": 3, None: 1}


def reference_targets(sizes, weights, budget):
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        targets.update(capped or shares)
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "a", "B", "é", None], [20, 3, 2, 1, 1], k=6_000)
    rows = [("word " * rng.randint(1, 40), source) for source in sources]
    rows += [
        ("just three words", "tiny"),
        (None, "blank"),
        *((text, "a") for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(
        spark,
        [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(rows)],
    )
    sizes = measure_documents(docs)
    return docs, sizes, plan_mix(sizes, assign_cyclic_weights(sizes), BUDGETS)


def test_weights_cycle_in_code_point_order_with_null_last(corpus):
    assert dict(assign_cyclic_weights(corpus[1]).collect()) == WEIGHTS


@pytest.mark.parametrize("budget", BUDGETS)
def test_mix_matches_sort_based_reference(corpus, budget):
    _, sizes, plan = corpus
    rows = count_copies(sizes, plan, budget).collect()
    totals = {
        source: sum(row.size for row in rows if row.source == source)
        for source in WEIGHTS
    }
    for source, target in reference_targets(totals, WEIGHTS, budget).items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.draw
        )
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        copies = [row.copies for row in source_rows if row.size] or [0]
        assert copies == sorted(copies, reverse=True)
        assert copies[0] - copies[-1] <= 1 and copies[0] <= 3


def test_smaller_budget_mixes_are_subsets_of_larger_ones(corpus):
    _, sizes, plan = corpus
    mixes = [
        Counter(
            dict(
                collect_sorted_tuples(
                    count_copies(sizes, plan, budget), "doc_id", "copies"
                )
            )
        )
        for budget in BUDGETS
    ]
    assert all(smaller < larger for smaller, larger in zip(mixes, mixes[1:]))


def test_sample_mix_repeats_full_rows_by_copy_count(corpus):
    docs, sizes, plan = corpus
    mix = sample_mix(docs, plan)
    assert mix.columns == docs.columns
    expected = Counter(
        dict(collect_sorted_tuples(count_copies(sizes, plan), "doc_id", "copies"))
    )
    assert Counter(row.doc_id for row in mix.select("doc_id").collect()) == expected


def test_duplicate_rows_are_sampled_equally_and_unweighted_sources_are_excluded(spark):
    rows = [(1, "a b", "en", "x")] * 2 + [
        (None, "c", "en", "y"),
        (2, "d " * 100_000, "en", "z"),
    ]
    sizes = measure_documents(documents(spark, rows))
    plan = plan_mix(
        sizes,
        create_literal_df(
            spark, [("x", 1.0), ("z", None)], "source string, weight double"
        ),
    )
    assert collect_sorted_tuples(count_copies(sizes, plan), "size", "taken") == [
        (1, 0),
        (2, 6),
        (2, 6),
        (100_000, 0),
    ]


def test_empty_input_produces_empty_mix(spark):
    sizes = measure_documents(documents(spark, []))
    assert (
        count_copies(sizes, plan_mix(sizes, assign_cyclic_weights(sizes))).count() == 0
    )


def test_source_mix_report_on_sample_data(spark, sample, sample_texts):
    rows = source_mix_report(spark, sample).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in sample_texts.items()
    }
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
