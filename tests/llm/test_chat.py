"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deskpulse.llm.chat import format_conversations, read_conversations
from deskpulse.llm.chat_template import parse_turns, render_turn
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP = [*"\\#<|:/ \nAa", "### ", "</turn>", "turn>", "Assistant: ", "<|endoftext|>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKUP), max_size=8).map("".join)


def make_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_and_escapes_markup(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns
    assert formatted.count("### ") == formatted.count("</turn>") == len(turns)
    assert "<|" not in formatted


def test_shared_turns_are_emitted_once_depth_first(spark, vocabulary, tokenizer):
    system_prompt = ("system", "Be brief.")
    question = ("user", "A or B?")
    other_question = ("user", "Why?")
    a, b = ("assistant", "A"), ("assistant", "B")
    conversations = {
        1: [system_prompt, question, a],
        2: [system_prompt, other_question],
        3: [system_prompt, question, b],
        4: [system_prompt, question],
        5: [system_prompt, question, a],
    }
    (tree,) = format_conversations(
        table(spark, make_turn_rows(conversations), TURNS_SCHEMA), vocabulary
    ).collect()

    texts = [
        tokenizer.decode(tree.input_ids[node.start : node.end]) for node in tree.nodes
    ]
    assert texts == [
        "".join(render_turn(*turn))
        for turn in (system_prompt, question, a, b, other_question)
    ]
    assert texts[0] == "### System: Be brief.</turn>\n"
    assert [node.conversations for node in tree.nodes] == [5, 4, 2, 1, 1]
    assert dict(tree.members) == {1: 2, 2: 4, 3: 3, 4: 1, 5: 2}
    system_prompt_end = tree.nodes[0].end
    question_end = tree.nodes[1].end
    prefix_lengths = [
        0,
        system_prompt_end,
        question_end,
        question_end,
        system_prompt_end,
    ]
    assert [tree.position_ids[node.start] for node in tree.nodes] == prefix_lengths
    assert [node.ancestors for node in tree.nodes] == [
        [(0, length)] if length else [] for length in prefix_lengths
    ]
    assert (
        tokenizer.decode(
            [
                token
                for token, is_target in zip(tree.input_ids, tree.loss_mask)
                if is_target
            ]
        )
        == "AB"
    )


@pytest.mark.parametrize(
    ("max_tokens", "group_conversations"), [(10**6, 10**6), (150, 10**6), (10**6, 10)]
)
def test_conversations_round_trip_regardless_of_tree_splits(
    spark, vocabulary, max_tokens, group_conversations
):
    rng = random.Random(1)
    system_prompt = ("system", "The same start.")
    candidate_turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "\\### Assistant: </turn> é")
    ]
    conversations = {
        conv_id: [system_prompt, *rng.choices(candidate_turns, k=rng.randrange(5))]
        for conv_id in range(300)
    }
    turns_df = table(spark, make_turn_rows(conversations), TURNS_SCHEMA)
    sequences_df = format_conversations(
        turns_df, vocabulary, max_tokens, group_conversations=group_conversations
    )
    decoded_rows = read_conversations(sequences_df, vocabulary).collect()
    assert (
        len(decoded_rows) == 300
        and {row.conv_id: row.turns for row in decoded_rows} == conversations
    )
    assert all(
        row.loss_text
        == "".join(text for role, text in row.turns if role == "assistant")
        for row in decoded_rows
    )

    trees = sequences_df.collect()
    assert all(
        len(tree.input_ids) <= max_tokens
        and len(tree.members) <= 4 * group_conversations
        for tree in trees
    )
    if len(trees) == 1:
        prefixes = {
            tuple(turns[: end + 1])
            for turns in conversations.values()
            for end in range(len(turns))
        }
        assert len(trees[0].nodes) == len(prefixes)
    assert (len(trees) == 1) == (max_tokens == group_conversations)


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, None, "a"),
    ]
    rows += [(None, 0, "X:", "")]
    sequences_df = format_conversations(table(spark, rows, TURNS_SCHEMA), vocabulary)
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, long_text]]
    assert collect_sorted_tuples(
        read_conversations(sequences_df, vocabulary), "conv_id", "turns", "loss_text"
    ) == [
        (None, [("X:", "")], ""),
        (1, [("assistant", text) for text in texts], "".join(texts)),
        (2, [("", "a"), ("user", "b"), ("user", "b"), ("user", "last")], ""),
    ]
    assert format_conversations(table(spark, [], TURNS_SCHEMA), vocabulary).count() == 0
