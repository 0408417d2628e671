"""Dictionary-based phrase tagging.

A phrase matches a text if it is a substring of one of the text's n-grams. The strategy depends on dictionary
size: a column expression for a few keywords, a broadcast Aho-Corasick automaton for a dictionary within the
size threshold, and a join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName
from leasemill.functions.text import ngram_text, ngrams
from leasemill.schemas import TEXT, build_schema
from leasemill.sources.tables import create_literal_df
from leasemill.sources.workspace import materialize

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

MAX_AUTOMATON_BYTES = 2 * 2**20


def build_keyword_table(
    spark: SparkSession, keywords: Mapping[str, Iterable[str]], prefix: str, start: int
) -> DataFrame:
    """Build a table of ``id``, ``name`` and ``category`` from keywords grouped by category.

    Each ID is ``prefix`` plus a sequence number from ``start``, assigned in code-point order of the names.
    """
    entries = sorted(
        {(name, category) for category, names in keywords.items() for name in names}
    )
    rows = [(f"{prefix}{index}", *entry) for index, entry in enumerate(entries, start)]
    return create_literal_df(
        spark, rows, build_schema(id=TEXT, name=TEXT, category=TEXT)
    )


def explode_tags(
    df: DataFrame, id_cols: Sequence[str], tags: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode ``tags`` into one row per tag. Rows without tags are dropped."""
    return df.select(*id_cols, F.explode(tags).alias(output_col))


def find_phrases(
    df: DataFrame,
    id_col: str,
    tokens: Column,
    dictionary: DataFrame,
    n: int = 3,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return one row per ID and non-empty dictionary ``phrase`` found within ``n`` consecutive tokens."""
    phrases = (
        dictionary.select("phrase")
        .where(f"phrase <> '' AND size(split(phrase, ' ')) <= {n}")
        .distinct()
    )
    n_bytes = phrases.agg(F.sum(F.octet_length("phrase"))).first()[0]
    if ahocorasick and n_bytes and n_bytes <= max_automaton_bytes:
        return explode_tags(
            df, [id_col], _aho_corasick_search(ngram_text(tokens, n), phrases), "phrase"
        )
    return _join_substrings(
        explode_tags(df, [id_col], F.array_distinct(ngrams(tokens, n)), "gram"), phrases
    )


def _aho_corasick_search(text: Column, phrases: DataFrame) -> Column:
    """Find all matching phrases in a single pass over ``text`` (Aho and Corasick, 1975)."""
    automaton = ahocorasick.Automaton()
    for (phrase,) in phrases.collect():
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    broadcast_automaton = phrases.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        iter_matches = broadcast_automaton.value.iter
        for texts in batches:
            yield texts.map(
                lambda value: sorted(
                    {phrase for _, phrase in iter_matches(value or "")}
                )
            )

    return search(text)


def _join_substrings(ngram_df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match phrases by joining on the substrings of each distinct n-gram, limited to the dictionary's phrase lengths."""
    ngram_df = materialize(ngram_df)
    phrase_lengths = phrases.agg(F.collect_set(F.length("phrase"))).scalar()
    substrings = (
        ngram_df.select("gram")
        .distinct()
        .withColumn("lengths", phrase_lengths)
        .selectExpr(
            "gram",
            "explode(filter(lengths, length -> length <= length(gram))) AS length",
        )
        .selectExpr(
            "gram", "length", "explode(sequence(1, length(gram) - length + 1)) AS start"
        )
        .selectExpr("gram", "substring(gram, start, length) AS phrase")
    )
    return (
        ngram_df.join(substrings.join(phrases, "phrase", "left_semi"), "gram")
        .drop("gram")
        .distinct()
    )
