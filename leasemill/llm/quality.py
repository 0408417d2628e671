"""Quality filtering with adaptive limits per language and source.

A word length or symbol ratio that indicates low quality in one source can be normal in another. Each signal is
therefore summarized in a quantile sketch per language and source, and a document fails a rule if it is far outside
its group's quartiles (Tukey's fences). Unlike a fixed percentile cutoff, this drops no rows from a group that has
no outliers.

The sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). It is a regular table with
bounded size per group, can be merged by summing counts, and is independent of how the rows are partitioned.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, optimization_barrier
from leasemill.llm.batches import map_texts
from leasemill.llm.tables import make_temp_column_names
from leasemill.llm.words import (
    WHITESPACE,
    HashedWords,
    ngram_hashes,
    ngram_starts,
    split_words,
)
from leasemill.sources.workspace import materialize_lookup, materialize

MIN_WORDS = 20
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 8, 30
SYMBOLS = "#*$%&|<>"

_BUCKET_RATIO, _LEAST_VALUE = 1.01, 1e-4
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNTED_CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_non_letters": string.digits + string.punctuation,
}
_METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    *_COUNTED_CHARACTERS,
)


@dataclass(frozen=True)
class QualityRule:
    """An upper limit on the ratio of two metrics, plus a lower limit if ``two_sided``.

    ``min_spread`` is a floor on the interquartile range. Without it, a low-variance group, such as one with
    almost no symbols or with many duplicates, would reject even the smallest deviation.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def signal(self, metrics: Column) -> Column:
        """Return the rule's ratio for a document, or null if the document has no words."""
        return F.try_divide(metrics[self.count], metrics[self.per])


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualityRule("non_letters", "n_non_letters", "word_chars", min_spread=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", min_spread=0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    QualityRule("stutter", "n_echoes", "n_words", min_spread=0.08),
)


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated n-gram of
    ``REPEAT_WINDOW`` words, and ``n_echoes`` counts words equal to the previous word. The symbol, capital and
    non-letter counts include ASCII characters only.
    """
    return map_texts(
        text,
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in _METRIC_NAMES),
    )


def _compute_batch_metrics(texts: list[bytes]) -> pa.Array:
    words = split_words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    columns = {
        "n_words": words.lengths,
        "word_chars": [
            len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_echoes": _count_adjacent_repeats(words),
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        columns[name] = [
            len(text) - len(text.translate(None, characters.encode())) for text in texts
        ]
    return pa.StructArray.from_arrays(
        [pa.array(columns[name], pa.int64()) for name in _METRIC_NAMES], _METRIC_NAMES
    )


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    starts = ngram_starts(words, REPEAT_WINDOW)
    window_hashes = ngram_hashes(words.values, REPEAT_WINDOW)[
        starts.values
    ] + starts.rows().view(np.uint64)
    order = window_hashes.argsort()
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts.values[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.diff(np.flatnonzero(is_covered).searchsorted(words.offsets))


def _count_adjacent_repeats(words: HashedWords) -> np.ndarray:
    starts = ngram_starts(words, 2).values
    return np.diff(
        starts[words.values[starts] == words.values[starts + 1]].searchsorted(
            words.offsets
        )
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        metrics["n_repeat_words"] * 100 > n_words * MAX_REPEAT_PERCENT
    )


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source``, with its ``compute_text_metrics`` struct as ``measures``."""
    return documents.select(
        "doc_id",
        "lang",
        "source",
        optimization_barrier(compute_text_metrics("text")).alias("measures"),
    )


def sketch_signals(
    measured: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the rows of ``measured`` that pass the base rules, by ``lang``, ``source``, ``rule`` and ``bucket``.

    The union of two sketches is the sketch of both corpora, so a stored sketch can be updated with each new crawl.
    """
    metrics = F.col("measures")
    buckets = [
        F.rint(
            F.log(F.greatest(rule.signal(metrics), F.lit(_LEAST_VALUE)))
            / math.log(_BUCKET_RATIO)
        )
        .cast("int")
        .alias(rule.name)
        for rule in rules
    ]
    signals = measured.filter(~_fails_base_rules(metrics)).unpivot(
        ["lang", "source"], buckets, "rule", "bucket"
    )
    return signals.groupBy("lang", "source", "rule", "bucket").count()


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute each rule's ``limits`` per ``lang`` and ``source``, at ``fence`` times the IQR beyond the quartiles.

    A group with fewer than ``min_documents`` documents falls back to the merged sketch for its language, or to the
    corpus-wide sketch if that is also too small. ``sketches`` is scanned twice.
    """
    scopes = """explode(array(named_struct('level', 2, 'lang', lang, 'source', source),
                              named_struct('level', 1, 'lang', lang, 'source', NULL),
                              named_struct('level', 0, 'lang', NULL, 'source', NULL))) AS scope"""
    merged = (
        sketches.selectExpr("*", scopes)
        .groupBy("scope", "rule", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    # Window partitions stay small: a sketch has at most a few thousand buckets regardless of document count.
    sketch_window = Window.partitionBy("scope", "rule")
    ranked = merged.repartition("scope").withColumns(
        {
            "rank": F.sum("count").over(sketch_window.orderBy("bucket")),
            "total": F.sum("count").over(sketch_window),
        }
    )

    def build_limits(rule: QualityRule) -> Column:
        q1, q3 = (
            F.pow(
                _BUCKET_RATIO,
                F.min(
                    F.when(
                        reaches_quartile & (F.col("rule") == rule.name), F.col("bucket")
                    )
                ),
            )
            for reaches_quartile in (
                F.expr("4 * rank >= total"),
                F.expr("4 * rank >= 3 * total"),
            )
        )
        margin = F.greatest(q3 - q1, F.lit(rule.min_spread)) * fence
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    per_scope = ranked.groupBy("scope").agg(
        F.max("total").alias("n"), F.struct(*map(build_limits, rules)).alias("limits")
    )
    eligible_scopes = per_scope.filter(f"n >= {min_documents} OR scope.level = 0")
    candidate_limits = (
        sketches.select("lang", "source")
        .distinct()
        .selectExpr("*", scopes)
        .join(eligible_scopes, "scope")
    )
    return candidate_limits.groupBy("lang", "source").agg(
        F.max_by("limits", "scope.level").alias("limits")
    )


def evaluate_document_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_metrics`` fields, ``base_failed``, ``kept`` and ``failed_rules``.

    The base rules reject documents with fewer than ``MIN_WORDS`` words, including null or empty ones, or with more
    than ``MAX_REPEAT_PERCENT`` percent of their words in repeated n-grams. The other rules use ``limits``, which
    by default are fitted to these documents with ``compute_adaptive_limits``. Limits are inclusive, and groups
    with no limits pass.

    A null language or source forms its own group. Duplicate rows are each counted and get the same result. Long
    texts are read once, without truncation. Empty input gives an empty result, and other columns are ignored.
    """
    measured = materialize(compute_document_metrics(documents))
    limits = _fit_limits(measured, rules) if limits is None else limits
    evaluated = _with_limits(measured, limits, "limits").withColumn(
        "verdict", _verdict("measures", "limits", rules)
    )
    return evaluated.select("doc_id", "measures.*", "verdict.*")


def drop_low_quality_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, with all columns unchanged.

    If ``limits`` is omitted, metrics are computed twice to avoid shuffling the texts in a join with their results.
    """
    metrics_col, limits_col = make_temp_column_names(documents, "measures", "limits")
    limits = (
        _fit_limits(compute_document_metrics(documents), rules)
        if limits is None
        else limits
    )
    joined = _with_limits(
        documents.withColumn(
            metrics_col, optimization_barrier(compute_text_metrics("text"))
        ),
        limits,
        limits_col,
    )
    return joined.filter(_verdict(metrics_col, limits_col, rules)["kept"]).drop(
        metrics_col, limits_col
    )


def _fit_limits(measured: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    return compute_adaptive_limits(materialize(sketch_signals(measured, rules)), rules)


def _with_limits(df: DataFrame, limits: DataFrame, limits_col: str) -> DataFrame:
    (group_col,), group_key = make_temp_column_names(df, "group"), F.struct(
        "lang", "source"
    )
    limits_by_group = materialize_lookup(
        limits.select(group_key, "limits").toDF(group_col, limits_col)
    )
    return (
        df.withColumn(group_col, group_key)
        .join(limits_by_group, group_col, "left")
        .drop(group_col)
    )


def _verdict(metrics_col: str, limits_col: str, rules: Sequence[QualityRule]) -> Column:
    def flag_violation(rule: QualityRule) -> Column:
        limit = F.col(limits_col)[rule.name]
        return F.when(
            ~rule.signal(F.col(metrics_col)).between(limit["low"], limit["high"]),
            rule.name,
        )

    failed_rules = F.array_compact(F.array(*map(flag_violation, rules)))
    base_failed = _fails_base_rules(F.col(metrics_col))
    is_kept = ~base_failed & (F.size(failed_rules) == 0)
    return F.struct(
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        failed_rules.alias("failed_rules"),
    )
