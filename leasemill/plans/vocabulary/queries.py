"""Entry points for the jobs that analyze description text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.store.listings import get_latest_postings
from leasemill.plans.vocabulary import phrases, synonyms
from leasemill.sources.tables import read_loaded_tables, read_table


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_postings(
        read_table(spark, data_dir, "raw_listings"), "description"
    )


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every scraped description, with and without stop words."""
    raw = read_table(spark, data_dir, "raw_listings", spread=True)
    return phrases.tokenize_descriptions(raw).select(
        "ingest_seq", "words", "filtered_words"
    )


def description_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all unigrams, bigrams and trigrams in the latest descriptions."""
    return phrases.count_ngrams(_read_descriptions(spark, data_dir))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bigram collocations that are missing from the amenity dictionary."""
    return phrases.find_collocations(_read_descriptions(spark, data_dir))


def lexicon_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the latest postings using a custom phrase lexicon instead of the preset keywords."""
    return phrases.tag_with_lexicon(
        _read_descriptions(spark, data_dir),
        read_table(spark, data_dir, "keyword_lexicon"),
    )


def district_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most distinctive terms in each district's posts."""
    return phrases.find_distinctive_terms(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms for each amenity keyword from the phrases used in descriptions."""
    return synonyms.suggest_synonyms(_read_descriptions(spark, data_dir))
