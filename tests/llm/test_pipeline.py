from collections import Counter

import corpus_pipeline
from deskpulse.llm.corpus import read_corpus, written
from tests.llm.support import documents, sha256


def run_stages(spark, docs, sample):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1] if results else docs, sample)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_removes_expected_documents(spark, sample, tokenizer):
    rows = [
        row[:4]
        for row in read_corpus(spark, sample, "documents").orderBy("doc_id").collect()
    ]
    original = " ".join(text for _, text, lang, _ in rows if lang == "en")[:16_000]
    # Synthetic rows: texts with no detectable language, then a new document with an exact and a near duplicate.
    synthetic_texts = {
        -1: None,
        -2: "",
        -3: "12 34 56",
        1_000: original + " ",
        1_001: original,
        1_002: original.title(),
    }
    rows += [(doc_id, text, "en", None) for doc_id, text in synthetic_texts.items()]
    *filtered, mixed, encoded = run_stages(
        spark, documents(spark, [*rows, rows[-3]]), sample
    )

    after_lang_filter, after_exact_dedup, after_near_dedup = (
        Counter(row.doc_id for row in stage_rows) for stage_rows in filtered
    )
    assert {row[0] for row in rows} - set(after_lang_filter) == {-1, -2, -3}
    assert [after_exact_dedup[doc_id] for doc_id in (1_000, 1_001, 1_002)] == [1, 0, 1]
    assert [after_near_dedup[doc_id] for doc_id in (1_000, 1_001, 1_002)] == [1, 0, 0]
    copies = Counter(row.doc_id for row in mixed)
    assert set(copies) < set(after_near_dedup) and 1 < max(copies.values()) <= 3
    assert Counter(row.doc_id for row in encoded) == copies
    texts = {row.doc_id: row.text for row in mixed}
    for row in encoded:
        assert row.ids == tokenizer.encode(texts[row.doc_id]).ids
        assert row.decoded_sha256 == sha256(texts[row.doc_id])


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
