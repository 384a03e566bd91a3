import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from deskpulse.llm import batches
from deskpulse.llm.bpe import decode_ids, encode_documents, build_word_table
from deskpulse.llm.queries import bpe_round_trip, bpe_round_trip_report
from deskpulse.llm.vocabulary import Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sha256, table
from tests.support import collect_sorted_tuples

# Fragments that exercise pre-tokenizer edge cases. U+1E4D0 became a letter only in Unicode 15.
TEXT_FRAGMENTS = [
    *" \n\t\r\x85\xa0\x1f'.,<|>-1aéЖ日😀²×_",
    "\U0001e4d0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
ALL_FRAGMENT_TRIPLES = "".join(
    a + b + c for a in TEXT_FRAGMENTS for b in TEXT_FRAGMENTS for c in TEXT_FRAGMENTS
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=3,
    )
)
@example([ALL_FRAGMENT_TRIPLES])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, vocabulary, texts):
    encoded = vocabulary.id_lists(
        vocabulary.encoder().encode_texts([text.encode() for text in texts])
    )
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("cached_words", [0, 150, 10**6])
def test_token_ids_are_independent_of_word_cache_state(
    monkeypatch, tokenizer, vocabulary, cached_words
):
    monkeypatch.setattr("deskpulse.llm.vocabulary.CACHED_WORDS", cached_words)
    encoder = Encoder(vocabulary)
    for texts in (
        [generate_text(1, 100)],
        [],
        [generate_text(1, 300), "", "é" * 40],
        [generate_text(1, 300)],
        ["é" * 40, generate_text(2, 300)],
    ):
        encoded = vocabulary.id_lists(
            encoder.encode_texts([text.encode() for text in texts])
        )
        assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("common_words", [0, 40, 10**6])
def test_token_ids_match_tokenizer_for_any_broadcast_size(
    spark, vocabulary, tokenizer, common_words
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, ALL_FRAGMENT_TRIPLES, "x" * 5_000]),
        (None, "no id"),
        (None, "none either"),
    ]
    rows += [(77, "twice the same"), (77, "twice the same"), (77, "and another text")]
    encoded_rows = encode_documents(
        documents(spark, rows), vocabulary, common_words
    ).collect()
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "").ids) for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_rows) == expected


def test_text_longer_than_one_slice_round_trips(spark, vocabulary):
    rows = [
        (1, "before"),
        (2, generate_text(2, 1_000) * 1_100 + generate_text(3, 3_000)),
        (3, "after"),
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary, 2_000)
    assert (
        collect_sorted_tuples(
            encoded_df.select("doc_id", decode_ids("ids", vocabulary).alias("text"))
        )
        == rows
    )


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = build_word_table(
        documents(spark, [(1, "to be, or not to be"), (2, "be")]), vocabulary
    )
    word_counts = dict(collect_sorted_tuples(words_df, "word", "occurrences"))
    assert word_counts == {
        "to": 1,
        " to": 1,
        " be": 2,
        "be": 1,
        ",": 1,
        " or": 1,
        " not": 1,
    }


def test_decoding_matches_tokenizer_on_truncated_and_unknown_ids(
    spark, vocabulary, tokenizer
):
    truncated_emoji_ids = tokenizer.encode("a😀b").ids[:2]
    id_lists = [
        None,
        [],
        [50256],
        truncated_emoji_ids,
        [64, 99_999, 65],
        list(range(300)),
    ]
    ids_df = table(spark, enumerate(id_lists), "number int, given array<int>")
    decoded = collect_sorted_tuples(
        ids_df.select("number", decode_ids("given", vocabulary).alias("text"))
    )
    assert decoded == list(
        enumerate(
            tokenizer.decode(ids or [], skip_special_tokens=False) for ids in id_lists
        )
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe_round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_groups_are_not_split_across_batches(monkeypatch):
    monkeypatch.setattr(batches, "GROUP_ROWS", 4)
    group_sizes = [1, 9, 2, 2, 30, 1, 3]
    arrow_table = pa.table(
        {"position": [position for size in group_sizes for position in range(size)]}
    )
    aligned_batches = batches.align_batches_to_groups(
        arrow_table.to_batches(3),
        lambda batch: np.flatnonzero(batch[0].to_numpy() == 0),
    )
    assert [
        size
        for batch, starts in aligned_batches
        for size in np.diff(starts, append=len(batch))
    ] == group_sizes


def test_round_trip_report_matches_tokenizer_on_sample(
    spark, sample, sample_texts, tokenizer
):
    ids_by_doc = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in sorted(sample_texts.items())
    }
    assert collect_sorted_tuples(bpe_round_trip_report(spark, sample)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
