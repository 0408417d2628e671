"""Tests that fingerprints estimate Jaccard similarity and the band join matches an all-pairs comparison."""

import pytest
from pyspark.sql import functions as F

from leasemill.llm.fingerprints import (
    compute_fingerprint,
    estimate_jaccard,
    find_matching_documents,
)
from tests.helpers import assert_rows, evaluate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    component_ids,
    make_documents_df,
    replace_words,
    generate_text,
    load_sample_rows,
    shingle_set,
)


def test_estimates_jaccard_similarity(spark):
    text = generate_text(1, 400)
    candidates = [
        text,
        *[replace_words(text, n_edits, 0) for n_edits in (5, 20, 60)],
        generate_text(2, 400),
        "",
        None,
    ]
    estimates = evaluate(
        spark,
        estimate_jaccard(
            compute_fingerprint("value"), compute_fingerprint(F.lit(text))
        ),
        candidates,
    )
    exact = [
        len(shingles & shingle_set(text)) / len(shingles | shingle_set(text))
        for shingles in map(shingle_set, candidates)
    ]
    assert estimates == pytest.approx(exact, abs=0.12)
    assert estimates[0] == 1
    assert estimates[-3:] == [0, 0, 0]


def test_fingerprints_are_deterministic_and_cover_full_text(spark):
    long_text = generate_text(3, 50_000)
    fingerprints = evaluate(
        spark,
        compute_fingerprint("value"),
        [
            "a b",
            long_text,
            f"{long_text} {generate_text(4, 9_000)}",
            "a b",
            None,
            "",
            " ",
        ],
    )
    assert fingerprints[0] == fingerprints[3]
    assert fingerprints[1] != fingerprints[2]
    assert fingerprints[4] == fingerprints[5] == fingerprints[6]


def test_finds_same_matches_as_brute_force(spark):
    rows = load_sample_rows() + EDGE_CASE_ROWS
    assignments = {
        (row[0], component_id)
        for row, component_id in zip(rows, component_ids(rows, "0.8"), strict=True)
    }
    expected = [
        (doc_id, component_id)
        for doc_id, component_id in assignments
        if doc_id not in (component_id, None)
    ]
    assert (
        assert_rows(find_matching_documents(make_documents_df(spark, rows)), expected)
        > 10
    )


def test_empty_table(spark):
    assert_rows(find_matching_documents(make_documents_df(spark, [])), [])
