"""Expressions for tokens, n-grams and keyword matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, as_column, bind_once

LETTERS_PATTERN = r"\p{L}+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{Nd}]+"
CLAUSE_BREAK = "|"

# Maps each accented lowercase Latin letter to its ASCII base letter.
_ACCENT_FOLDING_MAP = {
    letter: bare
    for letter in map(chr, range(0xE0, 0x1F00))
    if letter.islower() and (bare := unicodedata.normalize("NFD", letter)[0]).isascii()
} | {"đ": "d"}


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Matches Spark ML's ``Tokenizer``: punctuation and non-trailing empty tokens are preserved.
    Whitespace-only input returns an empty array, and an empty string returns one empty token.
    """
    # Splitting on a literal space is much faster than splitting on a regex.
    normalized = F.regexp_replace(F.lower(text), r"[\t-\r]", " ")
    return F.when(as_column(text).rlike(r"\A\s++\z"), _empty_string_array()).otherwise(
        F.split(F.rtrim(normalized), " ")
    )


def remove_stop_words(
    tokens: ColumnOrName, words: Iterable[str], lower_cased: bool = False
) -> Column:
    """Remove tokens that match any of ``words``, ignoring case.

    Pass ``lower_cased=True`` if the tokens are already lowercase to skip the per-token conversion.
    """
    stop_words = [word.lower() for word in words]
    return F.filter(
        tokens,
        lambda token: ~(token if lower_cased else F.lower(token)).isin(stop_words),
    )


def content_tokens(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Tokenize the text and remove stop words."""
    return remove_stop_words(tokenize(text), stop_words, lower_cased=True)


def ngrams(tokens: ColumnOrName, n: int) -> Column:
    """Return space-separated n-grams, or an empty array if there are fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError(f"an n-gram has at least one token, not {n}")

    def build_ngrams(token_array: Column) -> Column:
        def build_ngram(token: Column, index: Column) -> Column:
            return F.concat(
                token,
                *[
                    part
                    for offset in range(1, n)
                    for part in (F.lit(" "), token_array[index + offset])
                ],
            )

        return F.transform(
            F.slice(
                token_array, 1, F.greatest(F.size(token_array) - (n - 1), F.lit(0))
            ),
            build_ngram,
        )

    return as_column(tokens) if n == 1 else bind_once(tokens, build_ngrams)


def token_windows(tokens: ColumnOrName, *column_names: str) -> Column:
    """Return a generator expression that emits a sliding window of tokens, one row per token.

    Each row holds a token and those following it in ``column_names``, padded with nulls past the end.
    To produce n-grams as rows, concatenating these columns is twice as fast as exploding ``ngrams``.
    """

    def build_windows(token_array: Column) -> Column:
        return F.arrays_zip(
            *[
                F.slice(token_array, i + 1, F.size(token_array))
                for i in range(len(column_names))
            ]
        )

    return F.inline(bind_once(tokens, build_windows)).alias(*column_names)


def _build_keyword_array(keywords: Iterable[str]) -> Column:
    """Build an array of structs pairing each distinct keyword with its lowercase form, in code point order."""
    sorted_keywords = sorted(set(keywords))
    fields = {
        "keyword": sorted_keywords,
        "lowered": [keyword.lower() for keyword in sorted_keywords],
    }
    return F.arrays_zip(
        *[
            F.lit(values).cast("array<string>").alias(name)
            for name, values in fields.items()
        ]
    )


def match_keywords(ngram_array: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the sorted, distinct keywords that are a substring of any n-gram, ignoring case."""
    keyword_array = _build_keyword_array(keywords)
    return bind_once(
        F.transform(ngram_array, lambda ngram: F.lower(ngram)),
        lambda lowercase_ngrams: F.filter(
            keyword_array,
            lambda entry: F.exists(
                lowercase_ngrams, lambda ngram: ngram.contains(entry["lowered"])
            ),
        )["keyword"],
    )


def ngram_text(tokens: ColumnOrName, n: int) -> Column:
    """Concatenate the tokens with spaces, or return null if there are fewer than ``n``.

    Tokens contain no spaces, so a phrase with fewer than ``n`` spaces spans at most ``n`` adjacent tokens.
    It is therefore a substring of some n-gram if and only if it is a substring of this text.
    """
    return bind_once(
        tokens,
        lambda token_array: F.when(
            F.size(token_array) >= n, F.concat_ws(" ", token_array)
        ),
    )


def keywords_in_ngrams(
    tokens: ColumnOrName, keywords: Iterable[str], n: int = 3
) -> Column:
    """Return the ``match_keywords`` result for the n-grams of lowercase tokens, without materializing the n-grams."""
    keyword_array = _build_keyword_array(
        keyword for keyword in keywords if keyword.count(" ") < n
    )
    return bind_once(
        ngram_text(tokens, n),
        lambda text: F.filter(
            keyword_array, lambda entry: text.contains(entry["lowered"])
        )["keyword"],
    )


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize the text to Unicode NFC.

    Spark has no built-in for this, so it calls the ICU library bundled with Spark, keeping the data in the JVM.
    Select the result as a column before using it in a join condition or inside an aggregate.
    """

    def normalize(value: Column) -> Column:
        normalized = F.java_method(
            F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), value, F.lit(False)
        )
        return F.when(value.isNotNull(), normalized)

    return bind_once(text, normalize)


def tokenize_words(text: ColumnOrName, pattern: str = LETTERS_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the NFC-normalized, lowercased text."""
    return F.regexp_extract_all(F.lower(normalize_nfc(text)), F.lit(pattern), 0)


def fold_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, so 'Đường', composed or decomposed, becomes 'duong'."""
    folded = F.translate(
        F.lower(text),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_replace(folded, r"\p{M}+", "")


def tokenize_clauses(fragments: ColumnOrName) -> Column:
    """Tokenize into NFC-normalized, lowercase words, with ``CLAUSE_BREAK`` at punctuation and between fragments."""
    delimited = F.regexp_replace(
        F.concat_ws("\n", fragments), r"[.,:;!?()|\n][\s.,:;!?()|]*", CLAUSE_BREAK
    )
    return tokenize_words(
        delimited,
        rf"{ALPHANUMERIC_PATTERN}+(?:[-/]{ALPHANUMERIC_PATTERN}+)*+|[{CLAUSE_BREAK}]",
    )
