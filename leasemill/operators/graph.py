"""Graph algorithms over an edge table with ``src`` and ``dst`` columns.

Each iteration is materialized to the shared folder, which truncates lineage and limits recomputation after
an executor loss to one iteration. No step collects a node's neighbours in one task without reducing them first,
so high-degree nodes don't cause skew. An iteration's table is dropped as soon as no later iteration needs it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.forests import find_component_roots
from leasemill.operators.relational import union_all
from leasemill.sources.workspace import (
    drop_materialized,
    materialize,
    materialize_bucketed,
    materialize_with_count,
)

# Number of edges a task buffers in memory.
EDGES_PER_BATCH = 250_000

_TARGETS_PER_ROW = 10_000
_LEVELS_PER_PLAN = 16


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _propose_parents(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Return a candidate parent (``offer``) per ``node`` and edge batch: the lowest-ranked node in its local component."""

    def find_local_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([batch["src_rank"], batch["dst_rank"]])
        rank_order = np.argsort(ranks)
        roots = find_component_roots(
            len(nodes), *np.argsort(rank_order)[codes].reshape(2, -1)
        )
        return pa.record_batch(
            {"node": nodes.take(rank_order), "offer": nodes.take(rank_order[roots])}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                yield find_local_roots(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield find_local_roots(pa.concat_batches(buffer))

    ranked = edges.selectExpr(
        "*",
        *[
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
            for endpoint in ("src", "dst")
        ],
    )
    return ranked.mapInArrow(process_partition, edges.toDF("node", "offer").schema)


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node. A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes at random and
    merges each into its lowest-ranked neighbour. The node count shrinks by a constant factor, so even long paths
    take a logarithmic number of iterations. Tasks first contract batches of ``edges_per_batch`` edges locally,
    so a remaining graph that fits in one batch takes a single iteration.
    """
    edges, n_edges = materialize_with_count(_to_undirected(edges))
    mappings = []
    while n_edges > edges_per_batch:
        seed = len(mappings)
        parent_agg = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
        mapping = materialize(
            _propose_parents(edges, seed, edges_per_batch)
            .groupBy("node")
            .agg(parent_agg)
        )
        mappings.append(mapping)
        remapped = edges.join(mapping.toDF("src", "new_src"), "src").join(
            mapping.toDF("dst", "new_dst"), "dst"
        )
        contracted, n_edges = materialize_with_count(
            _to_undirected(remapped.selectExpr("new_src AS src", "new_dst AS dst"))
        )
        drop_materialized(edges)
        edges = contracted
    mappings.append(
        materialize(
            _propose_parents(edges.coalesce(1), len(mappings), edges_per_batch).toDF(
                "node", "component"
            )
        )
    )
    drop_materialized(edges)

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components


def components_by_shared_value(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that are transitively connected by shared non-null values.

    ``pairs`` must hold distinct (``node``, ``value``) rows and is read twice. Each node is linked only to the
    minimum node for its value, which gives the same components as linking all pairs.
    """
    pairs = pairs.select("node", "value").filter("value IS NOT NULL")
    min_nodes = materialize(
        pairs.groupBy("value")
        .agg(F.min("node").alias("dst"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return connected_components(
        pairs.join(min_nodes, "value").selectExpr("node AS src", "dst")
    )


def _build_adjacency_lists(edges: DataFrame) -> list[DataFrame]:
    """Build (``src``, ``degree``, ``targets``) tables: a bucketed one for regular nodes, and one for hubs, if any.

    A hub (high-degree node) has its list split to bound row size, and is stored separately to avoid bucket skew.
    """
    degrees, n_hubs = materialize_with_count(
        edges.groupBy("src").agg(F.count("*").alias("degree")),
        f"count_if(degree > {_TARGETS_PER_ROW})",
    )
    with_degree = edges.join(degrees, "src")
    targets = F.collect_list("dst").alias("targets")
    is_hub = F.col("degree") > _TARGETS_PER_ROW
    regular_nodes = materialize_bucketed(
        with_degree.filter(~is_hub).groupBy("src", "degree").agg(targets), "src"
    )
    salt = F.expr(f"pmod(xxhash64(dst), ceil(degree / {_TARGETS_PER_ROW})) AS part")
    hubs = (
        with_degree.filter(is_hub)
        .groupBy("src", "degree", salt)
        .agg(targets)
        .drop("part")
    )
    return [regular_nodes, materialize(hubs)] if n_hubs else [regular_nodes]


def shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``depth`` in a breadth-first search from ``start_nodes``.

    ``edges`` is read more than once, so it should be materialized.
    """
    adjacency_lists = _build_adjacency_lists(edges)
    frontier = materialize(
        start_nodes.select("node").distinct().withColumn("depth", F.lit(0))
    )
    levels = [frontier]
    for depth in count(1):
        sources = union_all(
            table.join(frontier.selectExpr("node AS src"), "src", "left_semi")
            for table in adjacency_lists
        )
        neighbours = sources.selectExpr("explode(targets) AS node")
        unvisited = neighbours.distinct().join(union_all(levels), "node", "left_anti")
        frontier, n_new = materialize_with_count(
            unvisited.withColumn("depth", F.lit(depth))
        )
        if n_new == 0:
            break
        if len(levels) == _LEVELS_PER_PLAN:
            levels = [materialize(union_all(levels))]
        levels.append(frontier)
    return union_all(levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` after exactly ``iterations`` updates (Page et al., 1999).

    ``edges`` must be distinct and reference values of ``node``. Both tables are read more than once. The score
    of dangling nodes (no outgoing edges) is redistributed across all nodes, so scores always sum to 1.
    """
    n_nodes = max(nodes.count(), 1)
    adjacency_lists = _build_adjacency_lists(edges)
    # Each score is a uniform base score plus the damped contributions from the node's incoming edges.
    base_score = 1 / n_nodes
    inflows = materialize(nodes.selectExpr("node", "0D AS inflow").filter("false"))
    damped_inflow = F.zeroifnull("inflow") * damping
    for _ in range(iterations):
        sources = union_all(
            table.join(inflows, F.expr("src = node"), "left")
            for table in adjacency_lists
        )
        scored = sources.withColumn("score", damped_inflow + base_score)
        contributions = scored.selectExpr(
            "explode(targets) AS node", "score / degree AS share"
        )
        aggregated = contributions.groupBy("node").agg(F.expr("sum(share) AS inflow"))
        new_inflows, total_inflow = materialize_with_count(aggregated, "sum(inflow)")
        drop_materialized(inflows)
        inflows = new_inflows
        base_score = (1 - damping * total_inflow) / n_nodes
    return (
        nodes.join(inflows, "node", "left")
        .withColumn("score", damped_inflow + base_score)
        .drop("inflow")
    )
