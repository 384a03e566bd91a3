"""Question answering over text, by extracting the best-matching sentence or calling a supplied language model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import sentences, count_shared_words, words
from deskpulse.operators.joins import semi_join
from deskpulse.operators.rows import evaluate_once
from deskpulse.operators.skew import hot_keys, salt_hot_keys

# Takes the system prompt (or None), the prompt and the temperature, and returns the answer.
LanguageModel = Callable[[str | None, str, float], str]
# Called once per task, so that weights or a client are initialised on the executor and never serialised.
ModelLoader = Callable[[], LanguageModel]


def extract_best_sentence(
    df: DataFrame, text_col: str, question: Column, fallback: Column
) -> DataFrame:
    """Add ``answer``, the first sentence that shares the most distinct words with the question.

    Also adds the overlap count as ``shared_words``. If it is 0, the answer is ``fallback``.
    """
    tokenized_df = evaluate_once(
        df, _asked=words(question), _sentences=sentences(text_col)
    )
    scored_df = evaluate_once(
        tokenized_df,
        _shared=F.transform("_sentences", lambda s: count_shared_words("_asked", s)),
    )
    max_overlap = F.array_max("_shared")
    best_sentence = F.element_at(
        "_sentences", F.array_position("_shared", max_overlap).cast("int")
    )
    answer = F.when(max_overlap > 0, best_sentence).otherwise(fallback)
    return scored_df.select(
        *df.columns, max_overlap.alias("shared_words"), answer.alias("answer")
    )


def extract_answers(
    questions: DataFrame, texts: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add to each question an ``answer`` extracted from the ``text`` with the same ``key``.

    Like `extract_best_sentence`, but for many questions per text. The answer is null if no sentence shares a word with
    the ``question``. Each text is sorted before its questions and indexed once (once per salt for a hot key), so each
    question only needs an index lookup of its own words.
    """
    salted_df, replicated_df = salt_hot_keys(
        questions,
        semi_join(texts, questions, [key]),
        [key],
        spread_by,
        hot_keys(questions, [key]),
    )
    salted_df = salted_df.select(
        key, "_salt", F.struct(*questions.columns).alias("row")
    )
    sorted_df = (
        replicated_df.select(key, "_salt", "text")
        .unionByName(salted_df, allowMissingColumns=True)
        .repartition(key, "_salt")
        .sortWithinPartitions(key, "_salt", F.isnotnull("row"))
    )
    tokenized_df = evaluate_once(sorted_df, sentences=sentences("text")).select(
        "row",
        words("row.question").alias("asked"),
        "sentences",
        F.transform("sentences", words).alias("words"),
    )

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for question_words, text_sentences, sentence_words in zip(
                *batch.columns[1:]
            ):
                if text_sentences.is_valid:
                    index = _SentenceIndex(
                        text_sentences.as_py(), sentence_words.values
                    )
                else:
                    answers.append(index.best(question_words.as_py()))
            yield pa.record_batch(
                {
                    "row": batch["row"].drop_null(),
                    "answer": pa.array(answers, pa.string()),
                }
            )

    schema = tokenized_df.select(
        "row", F.lit(None).cast("string").alias("answer")
    ).schema
    return tokenized_df.mapInArrow(answer_batches, schema).select("row.*", "answer")


class _SentenceIndex:
    """Inverted index from words to the sentences of a single text."""

    def __init__(self, text_sentences: list[str], sentence_words: pa.ListArray):
        self._sentences = text_sentences
        self._numbers = defaultdict(set)
        flat_words = sentence_words.flatten().to_numpy(zero_copy_only=False)
        for word, sentence_idx in zip(
            flat_words, sentence_words.value_parent_indices().to_numpy().tolist()
        ):
            self._numbers[word].add(sentence_idx)
        self._sentences_with = cache(
            lambda word: np.fromiter(self._numbers[word], np.intp)
        )

    def best(self, question_words: list[str]) -> str | None:
        postings = [
            self._sentences_with(word)
            for word in set(question_words)
            if word in self._numbers
        ]
        return (
            self._sentences[np.bincount(np.concatenate(postings)).argmax()]
            if postings
            else None
        )


def call_model(prompts: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Call the model with each row's ``system_prompt``, ``prompt`` and ``temperature``; add ``answer`` and ``failure``.

    A call that raises or returns a non-string is recorded in ``failure`` and does not stop the other calls.
    """

    @F.pandas_udf("answer string, failure string")
    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for batch in batches:
            model = load_model() if model is None else model
            responses = [
                _try_call(model, *args) for args in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(responses, columns=["answer", "failure"])

    response = generate.asNondeterministic()(
        F.struct("system_prompt", "prompt", "temperature")
    )
    return prompts.withColumn("_reply", response).select(*prompts.columns, "_reply.*")


def _try_call(model: LanguageModel, *args: object) -> tuple[str | None, str | None]:
    try:
        answer = model(*args)
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
    return (
        (answer, None)
        if isinstance(answer, str)
        else (None, "The model returned no text.")
    )
