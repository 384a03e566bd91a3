import pytest
from pyspark.sql import functions as F

from deskpulse.llm.corpus import read_corpus
from deskpulse.llm.language import (
    filter_accepted_documents,
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from deskpulse.llm.language_model import LanguageModel
from deskpulse.llm.queries import language_report
from tests.llm.support import documents, table
from tests.support import data_folder, collect_sorted_tuples

# Synthetic languages. "hotel" is equally frequent in both, so it is ambiguous on its own.
GERMAN = "hotel zwack pfuhl schuz"
FRENCH = "hotel quoix beaux ligne"
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(
            spark, [(1, GERMAN, "de"), (2, FRENCH, "fr"), (3, "unlabelled", None)]
        )
    )


def test_held_out_accuracy(spark):
    docs_df = read_corpus(spark, data_folder("sf0.01"), "documents")
    fitted_model = LanguageModel.fit(
        docs_df.filter("doc_id % 2 = 0"), sample_per_language=40
    )
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        extract_document_evidence(held_out_df), fitted_model
    ).select("key.doc_id", "language", "accepted")
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    context_pages = [
        *[("http://de.mixed.com/", GERMAN), ("http://fr.mixed.com/", FRENCH)] * 20,
        *[("http://a.berlin.com/", GERMAN), ("http://a.paris.com/", FRENCH)] * 20,
    ]
    cases = [
        ("http://de.mixed.com/x", "hotel", "de"),
        ("http://fr.mixed.com/x", "hotel", "fr"),
        ("http://new.berlin.com/", "hotel", "de"),
        ("http://new.paris.com/", "hotel", "fr"),
        ("http://unseen.at/", "hotel", "de"),
        ("http://unseen.fr/", "hotel", "fr"),
        ("http://one.org/", "<html lang=de-CH>hotel", "de"),
        ("http://two.net/", "<HTML LANG='FR'>hotel", "fr"),
        ("http://de.mixed.com/y", f'<html lang="de">{FRENCH}', "fr"),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)] + [
        (None, *row) for row in context_pages
    ]
    predictions_df = identify_languages(
        extract_page_evidence(table(spark, rows, PAGES_SCHEMA)),
        model,
        min_confidence=0.75,
    )
    expected = [(page_id, case[2], True) for page_id, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(
            predictions_df.filter("page_id IS NOT NULL"),
            "page_id",
            "language",
            "accepted",
        )
        == expected
    )


def test_language_declared_by_all_pages_has_low_weight(spark, model):
    rows = [(None, None, f'<html lang="de">{text}') for text in [GERMAN, FRENCH] * 100]
    pages_df = table(spark, [*rows, (1, None, '<html lang="de">hotel')], PAGES_SCHEMA)
    assert (
        identify_languages(extract_page_evidence(pages_df), model)
        .filter("page_id = 1")
        .first()
        .confidence
        < 0.55
    )


def test_extract_page_evidence_parses_html_and_urls(spark):
    html = '<meta content="pt-BR" http-equiv="Content-Language"><script>a<b</script><nav>menu</nav><p>x&amp;y<!-- z'
    rows = [
        (1, "HTTPS://me@News.Site.co.uk:80/a.de", html),
        (2, None, None),
        (3, "http://10.0.0.1/", ""),
    ]
    evidence_df = extract_page_evidence(table(spark, rows, PAGES_SCHEMA)).withColumn(
        "text", F.trim("text")
    )
    assert collect_sorted_tuples(evidence_df) == [
        (1, "x y", "pt", "uk", "site.co.uk", "news.site.co.uk"),
        (2, "", None, "", "", ""),
        (3, "", None, "", "0.1", "10.0.0.1"),
    ]


def test_keeps_only_documents_in_known_languages(spark, model):
    rejected_texts = [
        None,
        "",
        " \n",
        "12345 67.89 ###",
        "日本語のテキスト",
        "xkcd qwrt vbnm",
    ]
    accepted_rows = [
        (None, GERMAN, None, None),
        (10, FRENCH, "x", "s"),
        (10, FRENCH, "x", "s"),
        (11, f"{GERMAN} " * 100_000),
    ]
    docs_df = documents(spark, [*enumerate(rejected_texts), *accepted_rows])
    accepted_df = filter_accepted_documents(
        docs_df, identify_languages(extract_document_evidence(docs_df), model)
    )
    assert accepted_df.columns == docs_df.columns
    assert collect_sorted_tuples(accepted_df, "doc_id") == [
        (None,),
        (10,),
        (10,),
        (11,),
    ]


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [])
    fitted_model = LanguageModel.fit(empty_df)
    assert (
        identify_languages(extract_document_evidence(empty_df), fitted_model).count()
        == 0
    )
    predictions_df = identify_languages(
        extract_document_evidence(documents(spark, [(1, GERMAN)])), fitted_model
    )
    assert collect_sorted_tuples(predictions_df, "language", "accepted") == [
        ("und", False)
    ]


def test_language_report_covers_all_documents_and_pages(spark, sample, sample_texts):
    rows = language_report(spark, sample).collect()
    page_rows = [row for row in rows if row.page_id is not None]
    assert sorted(row.doc_id for row in rows if row.page_id is None) == sorted(
        sample_texts
    )
    assert len(page_rows) == read_corpus(spark, sample, "pages").count()
    assert sum(row.language == row.declared for row in page_rows) > 0.9 * len(page_rows)
