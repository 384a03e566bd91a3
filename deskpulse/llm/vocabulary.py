"""Byte-level BPE vocabulary and encoder, with word-level pre-tokenization that leaves the token ids unchanged."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.batches import (
    concat_by_offsets,
    limit_batch_size,
    lengths_to_offsets,
    iter_text_slices,
)

DEFAULT_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 2**20
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 1_024
BYTES_PER_CALL = 5 * 2**20

_PUNCTUATION = ".,;:!?"
_OTHER, _LETTER, _STOP, _BLANK = range(4)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if byte.isalnum()
        else (
            _BLANK
            if byte.isspace()
            else _STOP if byte in _PUNCTUATION.encode() else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` library's format, broadcast to the executors once."""

    shipped: Broadcast
    id_type: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load the tokenizer file at ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        Disables truncation and padding, and rejects tokenizers whose tokens may span words. Also applies
        `limit_batch_size` to the session, because words and token ids use several times the memory of the source text.
        """
        config = json.loads(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}").read_bytes()
        )
        if not _supports_per_word_encoding(config):
            raise ValueError(
                "Only byte-level BPE with the standard splitting and no normaliser is supported."
            )
        limit_batch_size(spark)
        max_id = max(
            chain(
                config["model"]["vocab"].values(),
                (t["id"] for t in config["added_tokens"]),
            )
        )
        config_json = json.dumps({**config, "truncation": None, "padding": None})
        return cls(
            spark.sparkContext.broadcast({"json": config_json}),
            np.dtype("<u2" if max_id < 2**16 else "<u4"),
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder. It is stored in the broadcast value so its cache persists across tasks."""
        if "encoder" not in self.shipped.value:
            self.shipped.value["encoder"] = Encoder(self)
        return self.shipped.value["encoder"]

    def pieces(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        config = json.loads(self.shipped.value["json"])
        # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        to_latin1 = dict(
            enumerate(sorted(set(range(256)).difference(printable)), start=0x100)
        )
        id_to_bytes = {
            n: token.translate(to_latin1).encode("latin-1")
            for token, n in config["model"]["vocab"].items()
        }
        id_to_bytes.update(
            {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        )
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def id_lists(self, packed: Sequence[bytes]) -> pa.ListArray:
        """Unpack binary token ids into lists of integers."""
        offsets = (
            lengths_to_offsets([len(ids) for ids in packed]) // self.id_type.itemsize
        )
        ids = np.frombuffer(b"".join(packed), self.id_type).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(rf"[<\[][^\s{_PUNCTUATION}]*", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Executor-side text encoder. Token ids are packed as bytes using the vocabulary's ``id_type``."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.shipped.value["json"])
        self._id_type = vocabulary.id_type
        self._piece_bytes = np.array([len(piece) for piece in vocabulary.pieces()])
        self._cached_words = pa.array([], pa.large_string())
        self._cached_ids = pa.array([], pa.binary())

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are tokenized in batches, and boundaries recovered from byte lengths."""
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, batches)), self._id_type
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        packed_offsets = (
            np.searchsorted(lengths_to_offsets(self._piece_bytes[ids]), word_offsets)
            * ids.itemsize
        )
        buffers = [None, pa.py_buffer(packed_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(
            pa.binary()
        )

    def encode_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text. A bounded cache avoids re-tokenizing previously seen words."""
        words, text_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        return concat_by_offsets(
            self._encode_distinct(dict_array.dictionary).take(dict_array.indices),
            text_offsets,
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the input words, which are much the smaller side, and probe it with the cached words.
        word_indices = pc.index_in(self._cached_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        new_ids = self.encode_words(new_words)
        ids = pc.replace_with_mask(
            self._cached_ids.take(pa.array(cache_indices, mask=is_miss)),
            is_miss,
            new_ids,
        )
        self._remember(new_words, new_ids)
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        free_slots = CACHED_WORDS - len(self._cached_words)
        indices_to_cache = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )[:free_slots]
        if len(indices_to_cache):
            self._cached_words = pa.concat_arrays(
                [self._cached_words, words.take(indices_to_cache)]
            )
            self._cached_ids = pa.concat_arrays(
                [self._cached_ids, ids.take(indices_to_cache)]
            )

    def _ids_of(self, words: pa.Array) -> list[int]:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        return self._tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into words, returning a flat word array and each text's offset into it.

    Splits only at guaranteed token boundaries: from a letter to punctuation or whitespace, from punctuation to
    whitespace, and after a single newline. Any finer splitting is left to the tokenizer.
    """
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    classes[1:][(codes[:-1] == 0xC3) & (codes[1:] | 0x20 != 0xB7)] = _LETTER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] != _OTHER) & (classes[1:] > classes[:-1])
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (codes[:-1] == ord("\n")) & (classes[1:] == _LETTER)
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids without a shuffle. Null text produces an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, BYTES_PER_CALL):
            yield vocabulary.id_lists(vocabulary.encoder().encode_texts(texts))

    return encode(F.coalesce(text, F.lit("")).cast("binary"))
