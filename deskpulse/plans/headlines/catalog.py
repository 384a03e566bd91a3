"""Reports on all stored headlines, whether or not a request retrieved them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.lexicon import NEGATIVE_TERMS, POSITIVE_TERMS, lexicon_score
from deskpulse.functions.text import words
from deskpulse.operators.components import connected_components
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.headlines.pages import all_headlines
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize, materialize_if_needed


def group_urls_by_shared_headlines(
    urls: DataFrame, url_headlines: DataFrame
) -> DataFrame:
    """Group ``urls`` into connected components linked by shared headlines.

    ``url_headlines`` holds (``url``, ``headline``) pairs. Each URL is linked only to the headline's minimum URL (its
    hub), so a widely shared headline adds just one edge per URL.
    """
    url_headlines = materialize(url_headlines.select("url", "headline").distinct())
    hubs = (
        url_headlines.groupBy("headline")
        .agg(F.min("url").alias("hub"), F.count("*").alias("urls"))
        .filter("urls > 1")
    )
    edges = lookup_join(
        url_headlines, hubs, ["headline"], spread_by="url", how="inner"
    ).select("url", "hub")
    components = connected_components(edges).withColumnRenamed("node", "url")
    url_groups = materialize_if_needed(
        urls.join(components, "url", "left").select(
            "url", F.coalesce("root", "url").alias("group_url")
        )
    )
    group_sizes = url_groups.groupBy("group_url").agg(F.count("*").alias("group_size"))
    return lookup_join(url_groups, group_sizes, ["group_url"], spread_by="url").select(
        "url", "group_url", "group_size"
    )


def audit_terms(headlines: DataFrame) -> DataFrame:
    """Count the distinct headlines matching each lexicon term as a substring and as a whole word.

    ``top_host_word`` is the most frequent longer word containing the term.
    """
    polarities = {
        **dict.fromkeys(POSITIVE_TERMS, 1),
        **dict.fromkeys(NEGATIVE_TERMS, -1),
    }
    text = F.col("text")
    term = F.col("term")
    word = F.col("word")
    count = F.col("count")
    matching_words = F.array_distinct(
        F.filter(words(text), lambda token: token.contains(term))
    )
    # Each match emits one row per matching word, plus a null-word row used to count the headline itself.
    match_counts = (
        headlines.select("headline")
        .distinct()
        .select(F.lower("headline").alias("text"))
        .select(
            text,
            F.explode(
                F.filter(F.lit(list(polarities)), lambda x: text.contains(x))
            ).alias("term"),
        )
        .select(
            term, F.explode(F.array_append(matching_words, F.lit(None))).alias("word")
        )
        .groupBy(term, word)
        .count()
        .groupBy(term)
        .agg(
            F.sum(F.when(word.isNull(), count)).alias("substring_hits"),
            F.sum(F.when(word == term, count)).alias("word_hits"),
            F.min_by(word, F.when(word != term, F.struct(-count, word))).alias(
                "top_host_word"
            ),
        )
    )
    lexicon = create_literal_df(
        headlines.sparkSession, polarities.items(), "term string, polarity int"
    )
    return lexicon.join(match_counts, "term", "left").fillna(
        0, ["substring_hits", "word_hits"]
    )


def company_headline_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List every headline for each search URL, with its score and first and last seen timestamps.

    Returns one row per URL and headline, covering all headlines in every snapshot rather than just the first five.
    """
    return (
        all_headlines(read_table(spark, source, "news_pages"))
        .groupBy("url", "headline")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("score", lexicon_score(F.col("headline")))
    )


def company_story_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group search URLs that share headlines, directly or transitively, since their scores are not independent.

    Returns one row per URL, with its group's minimum URL and size.
    """
    pages = read_table(spark, source, "news_pages")
    return group_urls_by_shared_headlines(
        pages.select("url").distinct(), all_headlines(pages)
    )


def lexicon_term_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each lexicon term matches a headline as a substring versus as a whole word.

    Returns one row per term. ``top_host_word`` is the longer word causing the most matches, such as "said" for "ai".
    """
    return audit_terms(all_headlines(read_table(spark, source, "news_pages")))
