"""Pack conversations into prefix trees so that shared leading turns are trained on only once.

Conversations with the same first turn are merged into one sequence that lists the tree's turns in depth-first order.
Each token keeps the position ID it would have in the standalone conversation. It may attend to earlier tokens in its
own turn and to the intervals of ancestor turns, which makes the sequence equivalent to the separate conversations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse.llm.chat_template import parse_turns, render_turn, unescape
from deskpulse.llm.corpus import null_to_empty, written
from deskpulse.llm.vocabulary import Vocabulary
from deskpulse.operators.joins import lookup_join

MAX_TOKENS = 16_384
CONVERSATIONS_PER_GROUP = 256
ROWS_PER_BATCH = 64

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_TYPE = pa.struct(
    {
        **_INTERVAL_FIELDS,
        "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
        "conversations": pa.int32(),
    }
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        # One node per turn. Weighting each node's loss by ``conversations`` gives the loss of the separate conversations.
        "nodes": pa.list_(_NODE_TYPE),
        # One entry per conversation, with the index of its last node.
        "members": pa.list_(pa.struct({"conv_id": pa.int64(), "node": pa.int32()})),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "formatted": pa.string(),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = MAX_TOKENS,
    trained_roles: Sequence[str] = ("assistant",),
    group_conversations: int = CONVERSATIONS_PER_GROUP,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences matching `SEQUENCE_SCHEMA`.

    The loss mask covers only the text of ``trained_roles``. A tree that exceeds ``max_tokens`` or has far more than
    ``group_conversations`` conversations is split into multiple sequences, each repeating the shared turns.
    Conversations are never truncated, so a long one can produce a sequence that exceeds ``max_tokens``.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Every row is a
    turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text.
    """
    keyed_turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.struct(
            null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
        ).alias("said"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "said"))
    ).said
    conversations = (
        keyed_turns.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .join(_split_large_trees(keyed_turns, group_conversations), "key", "left")
        .select(
            F.coalesce("group", F.xxhash64(F.get("turns", 0))).alias("group"),
            "turns",
            "key.conv_id",
        )
    )

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _build_prefix_trees(
            _tokenize_conversations(batches, vocabulary, trained_roles), max_tokens
        )
        return _to_record_batches((tree.sequence() for tree in trees), SEQUENCE_SCHEMA)

    # Sorting puts conversations in depth-first order, so a task only needs to hold one sequence at a time.
    sorted_conversations = conversations.repartition("group").sortWithinPartitions(
        "group", "turns", "conv_id"
    )
    return sorted_conversations.mapInArrow(
        build_sequences, from_arrow_schema(SEQUENCE_SCHEMA)
    )


def read_conversations(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``turns``, the ``formatted`` text, ``loss_text`` (the unescaped text covered by the loss mask)
    and ``n_tokens``.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pieces = np.array(vocabulary.pieces(), dtype=object)
        for batch in batches:
            for *token_columns, nodes, members in zip(*batch.columns):
                ids, positions, mask = (
                    column.values.to_numpy(zero_copy_only=False)
                    for column in token_columns
                )
                for member in members.as_py():
                    node = nodes[member["node"]].as_py()
                    indices = np.concatenate(
                        [
                            np.arange(span["start"], span["end"])
                            for span in (*node["ancestors"], node)
                        ]
                    )
                    if not np.array_equal(positions[indices], np.arange(len(indices))):
                        raise ValueError(
                            f"The positions of conversation {member['conv_id']} do not count up from 0."
                        )
                    formatted = b"".join(pieces[ids[indices]].tolist()).decode()
                    yield {
                        "conv_id": member["conv_id"],
                        "turns": list(parse_turns(formatted)),
                        "formatted": formatted,
                        "loss_text": unescape(
                            b"".join(
                                pieces[ids[indices[mask[indices]]]].tolist()
                            ).decode()
                        ),
                        "n_tokens": len(indices),
                    }

    return sequences.select(*SEQUENCE_SCHEMA.names).mapInArrow(
        lambda batches: _to_record_batches(
            decode_batches(batches), _CONVERSATION_SCHEMA
        ),
        from_arrow_schema(_CONVERSATION_SCHEMA),
    )


def _split_large_trees(turns: DataFrame, target_size: int) -> DataFrame:
    """Assign a ``group`` to each conversation with a prefix shared by more than ``target_size`` conversations.

    At the longest such prefix, whole branches and the conversations that end there are hash-partitioned into enough
    groups to meet the target size. Hashes are used only for partitioning; turns are compared in full before merging.
    """
    hashed = turns.select("key", "unnumbered", "turn", F.xxhash64("said").alias("hash"))
    turn_window = Window.partitionBy("key").orderBy("unnumbered", "turn", "hash")
    prefix_hash = F.bit_xor(F.xxhash64("depth", "hash")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prefixes = hashed.withColumn("depth", F.row_number().over(turn_window)).withColumn(
        "prefix", prefix_hash
    )
    branch_hash = F.coalesce(F.lead("prefix").over(turn_window), F.xxhash64("key"))
    prefixes = written(
        prefixes.select("key", "depth", "prefix", branch_hash.alias("branch"))
    )
    hot_prefixes = (
        prefixes.groupBy("prefix").count().where(F.col("count") > target_size)
    )
    group = F.xxhash64("prefix", F.pmod("branch", F.ceil(F.col("count") / target_size)))
    matched = lookup_join(
        prefixes, hot_prefixes, ["prefix"], spread_by="key", how="inner"
    )
    return matched.groupBy("key").agg(F.max_by(group, "depth").alias("group"))


class _PrefixTree:
    """Builder for one sequence. ``path`` holds the node indices of the most recently added conversation."""

    def __init__(self):
        self.nodes = []
        self.members = []
        self.path = []
        self.tokens = []
        self.size = 0

    def add(
        self,
        conv_id: int | None,
        n_shared: int,
        new_turns: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Add a conversation that extends the previous one's first ``n_shared`` turns with ``new_turns`` (IDs, loss mask)."""
        del self.path[n_shared:]
        for ids, mask in new_turns:
            ancestors = (
                self._visible_from(self.nodes[self.path[-1]]) if self.path else []
            )
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            start, self.size = self.size, self.size + len(ids)
            self.path.append(len(self.nodes))
            self.nodes.append(
                {
                    "start": start,
                    "end": self.size,
                    "ancestors": ancestors,
                    "conversations": 0,
                }
            )
            self.tokens.append(
                (ids, np.arange(position, position + len(ids), dtype=np.int32), mask)
            )
        for node_index in self.path:
            self.nodes[node_index]["conversations"] += 1
        self.members.append({"conv_id": conv_id, "node": self.path[-1]})

    def sequence(self) -> dict:
        return dict(
            zip(
                SEQUENCE_SCHEMA.names,
                [*map(np.concatenate, zip(*self.tokens)), self.nodes, self.members],
            )
        )

    @staticmethod
    def _visible_from(node: dict) -> list[dict]:
        """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
        intervals = node["ancestors"]
        start = node["start"]
        if intervals and intervals[-1]["end"] == start:
            intervals, start = intervals[:-1], intervals[-1]["start"]
        return [*intervals, {"start": start, "end": node["end"]}]


def _build_prefix_trees(
    conversations: Iterable[dict], max_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    prev_group = None
    prev_turns = []
    for conversation in conversations:
        turn_pairs = (
            zip(prev_turns, conversation["turns"])
            if conversation["group"] == prev_group
            else ()
        )
        n_shared = sum(
            1 for _ in takewhile(lambda pair: pair[0] == pair[1], turn_pairs)
        )
        prev_group, prev_turns, tokens = (
            conversation["group"],
            conversation["turns"],
            conversation["tokens"],
        )
        n_new_tokens = sum(len(ids) for ids, _ in tokens[n_shared:])
        if tree.members and (
            n_shared == 0
            or (n_new_tokens > 0 and tree.size + n_new_tokens > max_tokens)
        ):
            yield tree
            tree, n_shared = _PrefixTree(), 0
        tree.add(conversation["conv_id"], n_shared, tokens[n_shared:])
    if tree.members:
        yield tree


def _tokenize_conversations(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    trained_roles: Sequence[str],
) -> Iterator[dict]:
    """Yield each conversation with a ``tokens`` field holding the token IDs and loss mask of each turn.

    A turn's header, text and end marker are encoded separately so that no token crosses a loss mask boundary.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            rows = batch.slice(start, ROWS_PER_BATCH).to_pylist()
            tokens_by_turn = dict.fromkeys(
                (turn["role"], turn["text"]) for row in rows for turn in row["turns"]
            )
            texts = [
                part.encode() for turn in tokens_by_turn for part in render_turn(*turn)
            ]
            encoded = iter(vocabulary.encoder().encode_texts(texts))
            for role, text in tokens_by_turn:
                parts = [
                    np.frombuffer(packed, vocabulary.id_type)
                    for packed in islice(encoded, 3)
                ]
                mask = np.repeat(
                    [False, role in trained_roles, False], [len(part) for part in parts]
                )
                tokens_by_turn[role, text] = (
                    np.concatenate(parts).astype(np.int32),
                    mask,
                )
            for row in rows:
                yield {
                    **row,
                    "tokens": [
                        tokens_by_turn[turn["role"], turn["text"]]
                        for turn in row["turns"]
                    ],
                }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
