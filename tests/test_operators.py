"""Tests comparing the generic operators with single-machine reference implementations on skewed and edge-case input."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leasemill.functions.text import tokenize
from leasemill.operators import graph, ordering
from leasemill.operators.bloom import build_bloom_filter, probe_bloom_filter
from leasemill.operators.dimensions import add_surrogate_keys
from leasemill.operators.relational import cast_fields, rename_fields
from leasemill.operators.similarity import find_similar_texts
from leasemill.operators.statistics import exact_median
from leasemill.operators.tagging import find_phrases
from leasemill.schemas import INT, build_schema
from tests.helpers import assert_rows, collect_sorted_rows, table

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, null keys and labels, and long runs of null values."""
    rng = Random(3)
    rows = [
        (
            rng.choice(
                ["hot"] * 5
                + [None, None, "", str(rng.randrange(200)), str(rng.randrange(200))]
            ),
            rng.choice([None, "a", "é", "𝐀", "ｚ", '"\\']),
            seq,
            rng.choice([None, rng.randrange(-9, 9)]) if seq % 1_000 > 400 else None,
        )
        for seq in rng.sample(range(3_000), 3_000)
    ]
    return table(spark, "key string, label string, seq long, value int", rows)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slices", [1, 40, 3_000])
def test_sliced_scans_match_window_functions(skewed, keys, slices):
    window = Window.partitionBy(*keys).orderBy("label", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        F.last("value", ignorenulls=True).over(preceding_window),
        F.max("value").over(preceding_window),
        F.row_number().over(window) - 1,
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lead(F.struct("value")).over(window),
    )
    scanned = ordering.SlicedOrder(skewed, ["label", "seq"], keys, slices).scan(
        skewed,
        last=ordering.last_before("value"),
        highest=ordering.max_before("value"),
        position=ordering.rows_before(),
        total=ordering.group_sum("value"),
        following=ordering.next_row("value"),
    )
    assert_rows(scanned, collect_sorted_rows(expected))


def test_hot_key_is_spread_across_partitions(skewed, configure):
    configure(NO_COALESCE_SETTINGS)
    scanned = ordering.scan_in_order(
        skewed, ["seq"], ["key"], position=ordering.rows_before()
    )
    partition_sizes = Counter(
        row.task for row in scanned.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_rows_tied_on_leading_sort_key_are_spread_across_partitions(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    tied_df = spark.range(3_000).selectExpr(
        "TIMESTAMP_NTZ '2024-04-01 00:00:00.123456' AS time", "id"
    )
    scanned = ordering.scan_in_order(
        tied_df, ["time", "id"], position=ordering.rows_before()
    )
    rows = scanned.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.position == row.id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)


def test_forward_fill_preserves_leading_nulls(spark):
    df = table(spark, "seq long, value int", enumerate([None, 2, None, None, 5, None]))
    assert_rows(
        ordering.forward_fill(df, ["value"], ["seq"]), enumerate([None, 2, 2, 2, 5, 5])
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(
    skewed, configure, partitions
):
    configure(NO_COALESCE_SETTINGS)
    df = skewed.select("label", "seq")
    sorted_rows = sorted(
        collect_sorted_rows(df),
        key=lambda row: (row[0] is not None, row[0] or "", row[1]),
    )
    keyed_df = add_surrogate_keys(
        df.repartition(partitions), ["label", "seq"], "id", "H", 100
    )
    assert_rows(keyed_df, [(f"H{i}", *row) for i, row in enumerate(sorted_rows, 100)])


def test_exact_median(skewed):
    groups = defaultdict(list)
    for key, _, seq, value in collect_sorted_rows(skewed):
        if value is not None:
            groups[key].append(value * seq)
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in groups.items()
    ]
    assert_rows(exact_median(skewed, ["key"], F.expr("value * seq")), expected)


@pytest.mark.parametrize("edges_at_once", [2, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, configure, edges_at_once):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    chain = [f"c{i}" for i in Random(4).sample(range(60), 60)]
    star = [f"s{i}" for i in range(200)]
    cycle = ["x", "y", "z"]
    edges = [
        *pairwise(chain),
        *((leaf, star[50]) for leaf in star),
        *pairwise(cycle * 2),
        ("alone", "alone"),
    ]
    members = defaultdict(list)
    components = graph.connected_components(
        table(spark, "src string, dst string", edges), edges_at_once
    )
    for node, component in collect_sorted_rows(components):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [sorted(chain), sorted(star), cycle]


def test_split_adjacency_lists_preserve_depths_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(graph, "_TARGETS_PER_ROW", 2)
    edges = table(
        spark, "src long, dst long", [*[(0, leaf) for leaf in range(1, 5)], (4, 5)]
    )
    nodes = spark.range(6).toDF("node")
    assert_rows(
        graph.shortest_depths(edges, nodes.filter("node = 0")),
        enumerate([0, 1, 1, 1, 1, 2]),
    )
    # Each node starts with rank 1/6. The four dangling nodes distribute theirs across all nodes,
    # the hub splits its rank among four targets, and node 4 contributes all of its rank to node 5.
    contributions = [0, *[1 / 24] * 4, 1 / 6]
    assert_rows(
        graph.page_rank(nodes, edges, 1, damping=1.0),
        enumerate(1 / 9 + contribution for contribution in contributions),
    )


def test_shortest_depths_has_no_depth_limit(spark):
    edges = table(
        spark, "src int, dst int", [*pairwise(range(20)), (19, 0), (5, 2), (99, 0)]
    )
    assert_rows(
        graph.shortest_depths(edges, table(spark, "node int", [(0,)])),
        [(node, node) for node in range(20)],
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def test_similar_texts_in_dense_and_sparse_blocks(spark):
    rng = Random(5)
    blocks = {
        "crowded": {
            "".join(rng.choices("aê🏠", k=rng.randrange(7))) for _ in range(300)
        },
        "crowded, two bands": {
            "0123456789" + "".join(rng.choices("ab", k=rng.randrange(3, 9)))
            for _ in range(500)
        },
        "sparse": {"x" * length for length in (13, 14, 15, 16, 17, 20)},
    }
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [
        (block, text)
        for block, texts in blocks.items()
        for text in [*texts, *texts, None]
    ]
    assert_rows(
        find_similar_texts(
            table(spark, "block string, address string", rows), ["block"], "address"
        ),
        expected,
    )


@pytest.mark.parametrize("max_automaton_bytes", [0, 10_000], ids=["join", "automaton"])
def test_phrases_are_found_within_trigrams(spark, max_automaton_bytes):
    rng = Random(6)
    texts = ["".join(rng.choices("aê🏠.  ", k=rng.randrange(14))) for _ in range(200)]
    phrases = ["".join(rng.choices("aê🏠. ", k=rng.randrange(6))) for _ in range(100)]
    expected = set()
    for doc_id, words in enumerate(text.rstrip().split(" ") for text in texts):
        trigrams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
        expected |= {
            (doc_id, phrase)
            for phrase in phrases
            if phrase and any(phrase in gram for gram in trigrams)
        }
    documents = table(spark, "id int, text string", enumerate([*texts, None]))
    dictionary = table(
        spark, "phrase string", [(phrase,) for phrase in [*phrases, None]]
    )
    assert assert_rows(
        find_phrases(
            documents, "id", tokenize("text"), dictionary, 3, max_automaton_bytes
        ),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "concat('url', id) AS key")
    probed_df = probe_bloom_filter(
        keys, "key", build_bloom_filter(keys.filter("id < 20000"), "key"), "passes"
    )
    positives_by_membership = dict(
        probed_df.groupBy(probed_df.id < 20_000).agg(F.count_if("passes")).collect()
    )
    assert positives_by_membership[True] == 20_000
    assert positives_by_membership[False] < 100


def test_rename_swaps_columns_and_invalid_cast_returns_null(spark):
    swapped = rename_fields(
        table(spark, "a string, b string", [("1", "x")]), {"a": "b", "b": "a"}
    )
    assert_rows(cast_fields(swapped, build_schema(a=INT, b=INT)), [(None, 1)])
