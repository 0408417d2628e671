"""Tests that quality metrics are exact and limits adapt to each language and source."""

from collections import Counter

import numpy as np
import pytest

from leasemill.llm.quality import (
    compute_adaptive_limits,
    drop_low_quality_documents,
    evaluate_document_quality,
    compute_document_metrics,
    sketch_signals,
)
from leasemill.llm.queries import quality_verdicts
from tests.helpers import assert_rows, data_dir, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    split_words,
    write_documents,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def with_symbols(seed):
    return generate_text(seed, 60).replace(" ", " | ", 25)


def test_metrics_match_reference(spark, tmp_path):
    edge_cases = [
        generate_text(1, 19),
        generate_text(1, 20),
        "a\n\n \n \na\na\r\nA\na",
        "x " * 8,
        "x " * 9,
    ]
    repetition_boundary_texts = [
        f"{generate_text(2, 15)} {generate_text(3, n_words)} {generate_text(2, 15)}"
        for n_words in (69, 70)
    ]
    assert [reference_metrics(text)[-1] for text in repetition_boundary_texts] == [
        True,
        False,
    ]
    rows = (
        load_sample_rows()
        + EDGE_CASE_ROWS
        + make_document_rows(edge_cases + repetition_boundary_texts, 5000)
    )
    quality_df = quality_verdicts(spark, write_documents(tmp_path, rows))
    actual_df = quality_df.selectExpr(
        *quality_df.columns[:7], "kept IS NULL OR kept AND base_failed"
    )
    assert_rows(
        actual_df,
        [(doc_id, *reference_metrics(text), False) for doc_id, text, *_ in rows],
    )


def test_quality_filter_agrees_with_held_out_labels(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    labeled_df = (
        quality_verdicts(spark, data_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.99
    assert retention_by_label[0] < 0.1


def test_limits_adapt_to_the_source(spark):
    prose_rows = make_document_rows(
        [generate_text(seed, 60) for seed in range(400)], lang=None
    )
    table_rows = make_document_rows(
        map(with_symbols, range(100)), 1000, lang=None, source="tables"
    )
    # The same symbol-heavy text is rejected in a prose source and in a source too small to have its own limits.
    outlier_rows = [
        (2000, with_symbols(0), None, "web", 1),
        (2001, with_symbols(0), None, None, 1),
    ]
    corpus_df = make_documents_df(
        spark, prose_rows + table_rows + outlier_rows + EDGE_CASE_ROWS
    )
    filtered_df = drop_low_quality_documents(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    expected = [
        row[:2]
        for row in prose_rows + table_rows + EDGE_CASE_ROWS
        if not reference_metrics(row[1])[-1]
    ]
    assert_rows(filtered_df.select("doc_id", "text"), expected)


def test_rejects_consecutive_repeated_words_without_repeated_ngrams(spark):
    repetitive_text = " ".join(
        word for word in generate_text(1, 10).split() for _ in range(5)
    )
    quality_df = evaluate_document_quality(
        make_documents_df(
            spark,
            make_document_rows(
                [repetitive_text, *[generate_text(seed, 50) for seed in range(20)]]
            ),
        )
    )
    rejected_df = quality_df.filter("NOT kept").select(
        "base_failed", "n_echoes", "failed_rules"
    )
    assert_rows(rejected_df, [(False, 40, ["stutter"])])


def test_sketches_are_mergeable_and_accurate(spark):
    rows = make_document_rows(
        " ".join(word * (1 + seed % 4) for word in generate_text(seed, 25).split())
        for seed in range(200)
    )
    metric_dfs = (
        compute_document_metrics(make_documents_df(spark, subset))
        for subset in (rows, rows[:70], rows[70:])
    )
    full_sketch, *partial_sketches = map(sketch_signals, metric_dfs)
    limits = collect_sorted_rows(compute_adaptive_limits(full_sketch))
    assert limits == collect_sorted_rows(
        compute_adaptive_limits(partial_sketches[0].union(partial_sketches[1]))
    )
    q1, q3 = np.quantile(
        [reference_metrics(row[1])[1] / 25 for row in rows],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    assert limits[0][2]["word_length"]["high"] == pytest.approx(
        q3 + 3 * (q3 - q1), rel=0.015
    )


def test_empty_table(spark):
    assert_rows(drop_low_quality_documents(make_documents_df(spark, [])), [])
    assert_rows(evaluate_document_quality(make_documents_df(spark, [])), [])
