"""Language identification that combines text likelihoods with signals from the HTML markup and URL.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The last two factors are estimated from all rows being classified. A declared language is therefore weighted by its
observed reliability, and short texts fall back on the language of related rows: those on the same host if there are
enough, otherwise backing off to the domain, the suffix and finally the whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.logic import let
from deskpulse.llm.corpus import document_key, null_to_empty, written
from deskpulse.llm.language_model import UNDETERMINED, LanguageModel
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import evaluate_once

MIN_CONFIDENCE = 0.5
# Weight of the parent level's prior at each level of the hierarchy, as a pseudo-count of rows.
PRIOR_ROWS = 5.0
# Fraction of the prior that is distributed uniformly, so that even the largest host cannot override unambiguous text.
PRIOR_FLOOR = 0.01
# Assumed reliability of declared languages and country suffixes, until outweighed by corpus evidence.
DECLARATION_TRUST = 0.9
COUNTRY_TRUST = 0.7
# Maps each language to the country-code TLDs where it is dominant.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}

_LEVELS = ("suffix", "domain", "host")
_NOT_PROSE = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LANG_ATTRIBUTE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_LANG_HEADER = r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*[^/?#:.])"
_DOMAIN = r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract each page's ``page_id``, text content, declared language, and URL suffix, domain and host."""
    html = null_to_empty("html")
    host = F.regexp_extract(F.lower(F.trim(null_to_empty("url"))), _HOST, 1)
    declared = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (_LANG_ATTRIBUTE, _LANG_HEADER)
    )
    return pages.select(
        "page_id",
        F.regexp_replace(html, _NOT_PROSE, " ").alias("text"),
        F.lower(F.coalesce(*declared)).alias("declared"),
        F.regexp_extract(host, r"\.([a-z][^.]*)$", 1).alias("suffix"),
        F.regexp_extract(host, _DOMAIN, 0).alias("domain"),
        host.alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Extract each document's ``key`` and text. Documents have no markup or URL, so ``source`` is used as the host."""
    null_cols = (
        F.lit(None).cast("string").alias(name)
        for name in ("declared", "suffix", "domain")
    )
    return docs.select(
        document_key().alias("key"), "text", *null_cols, F.col("source").alias("host")
    )


def identify_languages(
    evidence: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Classify each row, replacing ``text`` with ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``text_language`` is the prediction from the text alone. A row is accepted if the predicted language is known and
    its posterior is at least ``min_confidence``. Text that is null or has no letters is undetermined, with confidence
    0. Ties are broken alphabetically. Rows missing a URL component are grouped together at that level, and duplicate
    rows all contribute to the priors.
    """
    spark = evidence.sparkSession
    languages = model.languages
    filled = evidence.withColumns({level: null_to_empty(level) for level in _LEVELS})
    scored = written(
        filled.withColumn("_scores", model.log_likelihoods(spark, F.col("text"))).drop(
            "text"
        )
    )
    df = evaluate_once(
        scored, _best=F.array_max("_scores"), _row_hash=F.xxhash64(*scored.columns)
    )
    df = evaluate_once(
        df,
        _text=_normalize(
            F.transform("_scores", lambda score: F.exp(score - F.col("_best")))
        ),
    )
    declaration_likelihoods = _declaration_likelihoods(df, languages)
    df = evaluate_once(
        df,
        _vote=_normalize(_elementwise_product(F.col("_text"), declaration_likelihoods)),
    )

    df = lookup_join(
        df, _compute_host_priors(df, languages), _LEVELS, spread_by="_row_hash"
    )
    prior = _update_prior(F.col("_host_votes"), F.col("_vote"), F.col("_prior"))
    smoothed_prior = F.transform(
        prior, lambda prob: (1 - PRIOR_FLOOR) * prob + PRIOR_FLOOR / len(languages)
    )
    df = evaluate_once(
        df, _posterior=_normalize(_elementwise_product(F.col("_vote"), smoothed_prior))
    )
    language = _most_likely_language("_posterior", languages)
    confidence = F.coalesce(F.array_max("_posterior"), F.lit(0.0))
    return df.select(
        *scored.drop("_scores").columns,
        language.alias("language"),
        confidence.alias("confidence"),
        _most_likely_language("_text", languages).alias("text_language"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
    )


def filter_accepted_documents(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Drop rejected rows from ``docs``. If there are few, Spark broadcasts their keys and avoids shuffling ``docs``."""
    rejected_keys = written(predictions.filter(~F.col("accepted")).select("key"))
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def _declaration_likelihoods(df: DataFrame, languages: Sequence[str]) -> Column:
    """Estimate P(declared | language) for each row by comparing all declarations with their text-based predictions."""
    n_languages = len(languages)
    # array_position returns 0 for a language unknown to the model, which wraps around to the index of UNDETERMINED.
    lang_index = F.pmod(
        F.array_position(F.lit(list(languages)), F.col("declared")) - 1,
        F.lit(n_languages),
    ).cast("int")
    counts = PRIOR_ROWS * (
        DECLARATION_TRUST * np.eye(n_languages) + (1 - DECLARATION_TRUST) / n_languages
    )
    for index, votes in (
        df.filter(F.isnotnull("declared"))
        .groupBy(lang_index)
        .agg(_elementwise_sum("_text", n_languages))
        .collect()
    ):
        counts[index] += votes
    likelihoods = F.from_json(
        F.lit(json.dumps((counts / counts.sum(axis=0)).tolist())),
        "array<array<double>>",
    )
    return F.coalesce(
        F.get(likelihoods, lang_index), F.array_repeat(F.lit(1.0), n_languages)
    )


def _compute_host_priors(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute each host's vote totals and its prior, which is estimated from all rows outside that host."""
    n_languages = len(languages)
    hosts = written(
        df.groupBy(*_LEVELS).agg(
            _elementwise_sum("_vote", n_languages).alias("_host_votes")
        )
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        _elementwise_sum("_host_votes", n_languages).alias("domain_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _elementwise_sum("_host_votes", n_languages).alias("suffix_votes")
    )
    corpus_votes = F.lit(
        hosts.agg(_elementwise_sum("_host_votes", n_languages)).first()[0]
    )

    joined = lookup_join(hosts, domains, ["suffix", "domain"], spread_by="host")
    joined = lookup_join(written(joined), suffixes, ["suffix"], spread_by="host")
    prior = _update_prior(
        corpus_votes,
        F.col("suffix_votes"),
        F.array_repeat(F.lit(1 / n_languages), n_languages),
    )
    prior = _update_prior(
        F.col("suffix_votes"),
        F.col("domain_votes"),
        _boost_country_languages(prior, languages),
    )
    prior = _update_prior(F.col("domain_votes"), F.col("_host_votes"), prior)
    return joined.select(*_LEVELS, "_host_votes", prior.alias("_prior"))


def _update_prior(group_votes: Column, own_votes: Column, prior: Column) -> Column:
    """Update ``prior`` with a group's leave-one-out votes, excluding ``own_votes`` to avoid double counting."""
    other_votes = F.zip_with(
        group_votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(other_votes, prior, lambda votes, prob: votes + PRIOR_ROWS * prob)
    )


def _boost_country_languages(prior: Column, languages: Sequence[str]) -> Column:
    suffix_matches = F.array(
        *(
            F.col("suffix").isin(COUNTRY_SUFFIXES.get(language, "").split())
            for language in languages
        )
    )
    boost = COUNTRY_TRUST / (1 - COUNTRY_TRUST)
    return _normalize(
        F.zip_with(
            prior,
            suffix_matches,
            lambda prob, is_match: prob + boost * is_match.cast("int"),
        )
    )


def _elementwise_sum(column: str, length: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.get(column, i)), F.lit(0.0)) for i in range(length))
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        weight_sum = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            weight_sum, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _most_likely_language(column: str, languages: Sequence[str]) -> Column:
    lang_index = F.array_position(column, F.array_max(column)).cast("int") - 1
    return F.coalesce(F.get(F.lit(list(languages)), lang_index), F.lit(UNDETERMINED))
