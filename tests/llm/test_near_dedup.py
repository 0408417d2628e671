"""Tests that near-duplicate connected components match a brute-force all-pairs comparison."""

import random

import pytest

from leasemill.llm import buckets
from leasemill.llm.linking import cluster_documents
from leasemill.llm.minhash import MultiIndexLSH
from leasemill.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from leasemill.llm.queries import near_duplicates
from leasemill.llm.tables import aggregate_for_skew_join
from leasemill.llm.tiles import verified_links
from leasemill.sources.workspace import hint_shuffle_hash
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    run_duckdb,
    physical_plan,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_rows,
    component_ids,
    make_documents_df,
    replace_words,
    generate_text,
    load_sample_rows,
    shingle_set,
    write_documents,
)
from tests.test_plans import SKEW_JOIN_SETTINGS


def test_components_match_brute_force(spark, tmp_path):
    # 17/20 shared shingles is exactly the 0.85 threshold and 16/20 is below it. The ends of the chain do not overlap.
    boundary_texts = [
        generate_text(1, 24),
        generate_text(1, 21),
        generate_text(2, 24),
        generate_text(2, 20),
    ]
    chain = [
        " ".join(generate_text(3, 300).split()[start : start + 100])
        for start in range(0, 200, 7)
    ]
    rows = (
        load_sample_rows()
        + EDGE_CASE_ROWS
        + make_document_rows(boundary_texts + chain, 5000)
    )
    expected_ids = component_ids(rows, "0.85")
    assert expected_ids[-len(chain) - 4 :] == [5000, 5000, 5002, 5003] + [5004] * len(
        chain
    )
    expected = [
        (row[0], len(shingle_set(row[1])), component_id, row[0] == component_id)
        for row, component_id in zip(rows, expected_ids, strict=True)
    ]
    assert_rows(near_duplicates(spark, write_documents(tmp_path, rows)), expected)


def test_sample_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    run_duckdb(
        input_dir,
        f"CREATE OR REPLACE VIEW documents AS FROM '{input_dir}/documents.parquet'",
    )
    assert assert_matches_sql(
        near_duplicates(spark, input_dir), "near_duplicates", input_dir
    )


def test_no_missed_links_in_hot_buckets(spark):
    template = generate_text(4, 200)
    close_variants, outliers = (
        [replace_words(template, n_edits, seed) for seed in range(40)]
        for n_edits in (1, 6)
    )
    # Each outlier links only to its own near duplicate, which is most likely assigned to a different block.
    outlier_duplicates = [
        replace_words(outlier, 2, 100 + seed) for seed, outlier in enumerate(outliers)
    ]
    rows = make_document_rows(
        outliers + close_variants + outlier_duplicates + [template] * 40
    )
    expected_ids = component_ids(rows, "0.85")
    assert len(set(expected_ids)) > 30
    clusters_df = cluster_documents(
        make_documents_df(spark, rows), MultiIndexLSH(0.85), block_texts=8
    )
    assert_rows(
        clusters_df.selectExpr("unit.doc_id AS id", "first.doc_id"),
        enumerate(expected_ids),
    )


def collect_cluster_ids(spark, rows, threshold, block_texts):
    clusters_df = cluster_documents(
        make_documents_df(spark, rows), MultiIndexLSH(float(threshold)), block_texts
    )
    cluster_id_by_doc = dict(
        clusters_df.selectExpr("unit.doc_id AS id", "first.doc_id").collect()
    )
    return [cluster_id_by_doc.get(doc_id, doc_id) for doc_id, *_ in rows]


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_no_missed_links_across_lengths_and_similarities(spark, threshold):
    # Truncation and substitutions from a small vocabulary yield many pairs near the threshold and no rare shingles.
    rng = random.Random(1)
    words = generate_text(6, 90).split()
    texts = []
    for _ in range(300):
        variant = words[rng.randrange(25) : 90 - rng.randrange(25)]
        for i in rng.sample(range(0, len(variant), 10), rng.randrange(3)):
            variant[i] = rng.choice("xy")
        texts.append(" ".join(variant))
    rows = make_document_rows(texts)
    assert collect_cluster_ids(spark, rows, threshold, block_texts=8) == component_ids(
        rows, threshold
    )


@pytest.mark.parametrize("crowd", ["common passage", "near copies"])
def test_hot_bucket_verification_cost_is_linear(spark, monkeypatch, crowd):
    assignment_counts = []

    def spy_verified_links(assignments_df, scheme):
        assignment_counts.append(assignments_df.selectExpr("inline(seats)").count())
        return verified_links(assignments_df, scheme)

    monkeypatch.setattr(buckets, "verified_links", spy_verified_links)
    passage = generate_text(7, 120)
    if crowd == "common passage":
        texts = [
            f"{passage} {generate_text(100 + seed // 2, 40)} {seed}"
            for seed in range(1_500)
        ]
        expected = [seed - seed % 2 for seed in range(1_500)]
    else:
        texts = [passage] + [
            replace_words(passage, 1 if seed % 2 else 8, seed)
            for seed in range(1, 1_500)
        ]
        expected = [0 if seed % 2 else seed for seed in range(1_500)]
    assert (
        collect_cluster_ids(spark, make_document_rows(texts), "0.85", block_texts=16)
        == expected
    )
    # Comparing every pair of blocks would take about 50 tile assignments per text.
    assert sum(assignment_counts) < 4 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    rows = (
        make_document_rows(
            [
                generate_text(5, 100),
                replace_words(generate_text(5, 100), 1, 0),
                replace_words(generate_text(5, 100), 9, 0),
            ]
        )
        + EDGE_CASE_ROWS
    )
    expected = [
        row
        for row in rows
        if row[0] not in (1, 9005, 2**63 - 1) and row[1] != generate_text(9009, 60)
    ]
    expected.append((9009, generate_text(9009, 60), "en", "web", 1))
    passthrough_values = ("mine",) * len(CLASHING_COLUMNS)
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        [row + passthrough_values for row in expected],
    )


def test_empty_table(spark):
    assert_rows(near_duplicate_components(make_documents_df(spark, [])), [])


def test_joining_hot_bucket_to_its_aggregate_uses_skew_join(spark, configure):
    configure(SKEW_JOIN_SETTINGS)
    entries_df = spark.range(20_000).selectExpr(
        "if(id < 12000, 0, id) AS key", "md5(string(id)) AS node"
    )
    joined_df = entries_df.join(
        hint_shuffle_hash(aggregate_for_skew_join(entries_df, "key", "count(*)")), "key"
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in physical_plan(joined_df)
