import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from deskpulse.llm.queries import token_store_report
from deskpulse.llm.token_store import (
    pack_chunk,
    read_tokens,
    unpack_chunk,
    write_tokens,
)
from tests.llm.support import table
from tests.support import collect_sorted_tuples


def make_encoded_docs(spark, rows):
    return (
        table(spark, rows, "doc_id bigint, given array<int>")
        .drop("ids")
        .withColumnRenamed("given", "ids")
    )


@given(
    st.lists(st.integers(0, 2**31 - 1) | st.integers(0, 3), min_size=1),
    st.sampled_from([1, 8]),
)
def test_chunk_round_trips(ids, plane_bits):
    assert (
        unpack_chunk(
            pa.BufferReader(pack_chunk(np.array(ids, np.int32), plane_bits))
        ).tolist()
        == ids
    )


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_documents_round_trip_in_id_order_across_chunks_and_shards(
    spark, tmp_path, planes
):
    rng = random.Random(1)
    store_dir = f"{tmp_path}/a store"
    lengths = [0, 1, 14, 15, 16, 31, 5_000, *range(150)]
    rows = [
        (rng.randint(-(2**62), 2**62), [rng.randrange(70_000) for _ in range(n)])
        for n in lengths
    ]
    rows += [(None, [5]), (7, None), (8, [2]), (8, [1]), (8, [1])]
    index = write_tokens(
        make_encoded_docs(spark, rows), store_dir, end_id=9, planes=planes, chunk_ids=16
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    terminated_docs = [(doc_id, [*(ids or []), 9]) for doc_id, ids in sorted_rows]
    offsets = accumulate((len(ids) for _, ids in terminated_docs), initial=0)
    expected = [
        (offset, *document) for offset, document in zip(offsets, terminated_docs)
    ]
    assert (
        collect_sorted_tuples(read_tokens(spark, store_dir), "start", "doc_id", "ids")
        == expected
    )
    assert collect_sorted_tuples(
        read_tokens(spark, store_dir, between=(7, 8)), "doc_id"
    ) == [(7,), (8,), (8,), (8,)]
    files = list(Path(store_dir).glob("*.planes"))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) == sum(
        row.n_bytes for row in index.collect()
    )


def test_store_rejects_overwrite_and_detects_corruption(spark, output):
    df = make_encoded_docs(spark, [(1, list(range(1_000)))])
    write_tokens(df, output)
    with pytest.raises(FileExistsError):
        write_tokens(df, output)
    (file,) = Path(output).glob("*.planes")
    content = bytearray(file.read_bytes())
    content[100] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="Zstd"):
        read_tokens(spark, output).collect()


def test_empty_input_produces_empty_store(spark, output):
    write_tokens(make_encoded_docs(spark, []), output)
    assert read_tokens(spark, output).count() == 0


def test_token_store_report_on_sample_data(spark, sample, sample_texts, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*tokenizer.encode(text).ids, 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_tuples(token_store_report(spark, sample)) == expected
