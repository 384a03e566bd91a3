import re
from itertools import product, zip_longest

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.merkle import (
    diff_paragraphs,
    fingerprint_documents,
    first_changed_paragraph,
    tree_similarity,
    merkle_tree,
)
from deskpulse.operators.rows import evaluate_once, create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    sha256,
)
from tests.support import collect_sorted_tuples

LINES = [f"Paragraph number {number}." for number in range(60)]


def sentences(text):
    return re.split("(?<=。)|[\n.]", text)


def reference_merkle_root(text):
    sections = [""]
    for line in (text or "").split("\n"):
        leaf = sha256(
            "P" + "".join(sha256(f"T{sentence}") for sentence in sentences(line))
        )
        sections[-1] += leaf
        if not line or leaf[0] in "01":
            sections.append("")
    return sha256("D" + "".join(sha256(f"S{leaves}") for leaves in sections if leaves))


def test_root_hashes_match_reference_on_edge_cases(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "\n",
                "\n\n",
                "a, 😀. \n日。本。",
                generate_text(1, 400_000),
            ]
        )
    ]
    rows += [(None, "x"), (20, "y"), (20, "y")]
    trees = fingerprint_documents(documents(spark, rows))
    actual = sorted(map(tuple, trees.select("doc_id", "tree.root").collect()), key=str)
    assert actual == sorted(
        ((doc_id, reference_merkle_root(text)) for doc_id, text in rows), key=str
    )
    assert "Python" not in get_executed_plan(trees)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_tree_comparisons_match_text_comparisons(spark):
    edits = [
        LINES,
        LINES[::-1],
        *(LINES[:length] for length in range(0, 24, 2)),
        [*LINES[:33], "new", *LINES[33:]],
    ]
    texts = [*map("\n".join, edits), "a\nb", "a\n\nb", "a\nb\n", "ab", "a\n"]
    texts += ["a.b", "a.c.b", "a。b", "a。.b", "", "."]
    pairs = create_literal_df(spark, product(texts, texts), "one string, other string")
    trees = evaluate_once(
        pairs, a=merkle_tree(F.col("one")), b=merkle_tree(F.col("other"))
    )
    a, b = trees.a, trees.b
    comparisons = trees.select(
        "one",
        "other",
        a.root == b.root,
        first_changed_paragraph(a, b),
        tree_similarity(a, b),
    ).collect()
    for left_text, right_text, is_equal, first_change, similarity in comparisons:
        left, right = left_text.split("\n"), right_text.split("\n")
        assert is_equal == (left_text == right_text)
        assert first_change == next(
            (i for i, (x, y) in enumerate(zip_longest(left, right)) if x != y), None
        )
        left, right = set(sentences(left_text)) - {""}, set(sentences(right_text)) - {
            ""
        }
        shared_size, *sizes = (
            sum(len(sentence) + 1 for sentence in group)
            for group in (left & right, left, right)
        )
        assert similarity == pytest.approx(
            2 * shared_size / sum(sizes) if any(sizes) else float(is_equal)
        )


def test_single_paragraph_similarity_stays_high_after_small_edit(spark):
    texts = [
        " ".join(LINES),
        " ".join([*LINES[:30], "Changed.", *LINES[31:]]),
        "Something else, entirely.",
    ]
    original, edited, unrelated = (merkle_tree(F.lit(text)) for text in texts)
    trees = evaluate_once(
        spark.range(1), original=original, edited=edited, unrelated=unrelated
    )
    edited_score, unrelated_score = trees.select(
        tree_similarity(trees.original, trees.edited),
        tree_similarity(trees.original, trees.unrelated),
    ).first()
    assert 0.95 < edited_score < 1 and unrelated_score == 0


def test_diff_paragraphs_locates_each_edit(spark):
    edited = [
        *LINES[:5],
        "inserted",
        *LINES[5:30],
        *LINES[31:50],
        "changed",
        *LINES[51:],
    ]
    old_df = documents(
        spark,
        [(1, "\n".join(LINES)), (2, "same"), (3, "a"), (4, "gone"), (None, "no id")],
    )
    new_df = documents(
        spark, [(1, "\n".join(edited)), (2, "same"), (2, "same"), (3, "a\na")]
    )
    assert collect_sorted_tuples(
        diff_paragraphs(fingerprint_documents(old_df), fingerprint_documents(new_df))
    ) == [
        (1, "added", 5, 8),
        (1, "added", 50, 7),
        (1, "removed", 30, 20),
        (1, "removed", 50, 20),
        (3, "added", 1, 1),
        (4, "removed", 0, 4),
    ]
