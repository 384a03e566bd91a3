from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deskpulse.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.support import data_folder


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")


@pytest.fixture(scope="session")
def sample() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
