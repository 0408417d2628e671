"""Connected components from LSH buckets, without enumerating a bucket's pairs or loading it into one task.

1. Each bucket's most central node is its leader, and buckets with the same leader form a group. Near-duplicates
   share dozens of buckets but few leaders, so each text is shuffled about once.
2. Common passages and templates create oversized buckets of dissimilar texts. Those nodes are re-bucketed by
   their rarest shingles (prefix filtering), which separates them unless they can reach the threshold.
3. Each group is hash-partitioned into blocks of bounded size, with the leader replicated to all of them. Each
   block is verified as one tile.
4. In groups with multiple blocks, nodes outside the largest component are then compared, block against block,
   with the nodes whose sizes still allow a match.

No step loses an edge. Only the last is superlinear, in the number of nodes that miss the threshold so narrowly
that neither the prefix filter nor the size filter prunes them. That work is spread evenly across tiles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.llm.batches import map_texts
from leasemill.llm.frequencies import sort_shared_by_frequency
from leasemill.llm.minhash import LSHScheme
from leasemill.llm.tables import aggregate_for_skew_join
from leasemill.llm.tiles import verified_links
from leasemill.llm.words import shingle_sets
from leasemill.operators.graph import connected_components
from leasemill.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_steps,
    hint_shuffle_hash,
)

# Target number of texts per block. Blocks hold fewer if the texts exceed the typical shingle count.
BLOCK_TEXTS = 256

_TYPICAL_SHINGLE_COUNT = 512
_MIN_BLOCK_TEXTS = 4
_BUCKETS_PER_BLOCK = 4
_MAX_SIZE_CLASS_RESOLUTION = 1_000


def find_bucket_components(
    nodes: DataFrame, scheme: LSHScheme, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return each ``node`` that is similar to another, with its ``component``.

    ``nodes`` must be materialized, with one row per ``node``: its ``text``, the ``size`` of its shingle set, its
    LSH ``keys``, and a ``centrality`` score that increases with the number of nodes it resembles.
    """

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        return verified_links(
            nodes.select("node", "text").join(hint_shuffle_hash(assignments), "node"),
            scheme,
        )

    load = f"least(greatest(size / {_TYPICAL_SHINGLE_COUNT}, 1) / {block_texts}, 1 / {_MIN_BLOCK_TEXTS})"
    groups = _build_candidate_groups(
        nodes, scheme, max(block_texts // _BUCKETS_PER_BLOCK, 2)
    ).withColumn("load", F.expr(load))
    block_counts = groups.groupBy("leader").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    large_groups, n_large_groups = materialize_with_count(
        block_counts.filter("n_blocks > 1")
    )
    sized_groups = groups.join(large_groups, "leader", "left").fillna(1, ["n_blocks"])
    components = connected_components(verify_tiles(_assign_leader_tiles(sized_groups)))
    if not n_large_groups:
        return components

    members = materialize(
        with_component(groups.join(large_groups, "leader"), components)
    )
    candidates = _build_unmatched_candidates(members, scheme)
    block_count_exprs = [
        "ceil(sum(load * (1 - side))) AS n_host_blocks",
        "ceil(sum(load * side)) AS n_guest_blocks",
    ]
    size_classes, n_size_classes = materialize_with_count(
        candidates.groupBy("venue")
        .agg(*map(F.expr, block_count_exprs))
        .filter("n_host_blocks > 0 AND n_guest_blocks > 0")
    )
    if not n_size_classes:
        return components
    return connected_components(
        verify_tiles(
            _assign_block_pair_tiles(candidates.join(size_classes, "venue"))
        ).union(components)
    )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node is its own component."""
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _max_match_size_sql(n_shared: str, scheme: LSHScheme) -> str:
    """Return SQL for the largest set size that can match a set of ``size``, given ``n_shared`` common shingles."""
    numerator, denominator = scheme.exact_threshold().as_integer_ratio()
    return f"(bigint({n_shared}) * {numerator + denominator} div {numerator} - size)"


def _min_match_size_sql(scheme: LSHScheme) -> str:
    """Return SQL for the smallest set size that can match a set of ``size``."""
    numerator, denominator = scheme.exact_threshold().as_integer_ratio()
    return f"((size * {numerator} + {denominator - 1}) div {denominator})"


def _build_candidate_groups(
    nodes: DataFrame, scheme: LSHScheme, max_bucket_size: int
) -> DataFrame:
    """Return one row per ``leader`` and ``node`` in its buckets, with the node's ``size`` and ``reach``.

    ``reach`` is the largest set size the node can match in any of those buckets.
    """
    max_match_size = f"{_max_match_size_sql('size', scheme)} AS reach"
    entries = _with_bucket_leaders(
        nodes.selectExpr(
            "node", "size", "centrality", max_match_size, "explode(keys) AS key"
        )
    )
    leader_or_null = F.when(F.col("n_nodes") <= max_bucket_size, F.col("leader"))
    groups, n_overflow_shingles = materialize_with_count(
        _deduplicate_group_members(entries.withColumn("leader", leader_or_null)),
        "sum(if(leader IS NULL, size, 0))",
    )
    if not n_overflow_shingles:
        return groups

    def rebucket() -> DataFrame:
        overflow_nodes = nodes.join(
            hint_shuffle_hash(groups.filter("leader IS NULL")), "node", "left_semi"
        )
        rebucketed = _with_bucket_leaders(
            _build_prefix_filter_entries(overflow_nodes, scheme, n_overflow_shingles)
        ).select(groups.columns)
        return _deduplicate_group_members(
            groups.filter("leader IS NOT NULL").union(rebucketed)
        )

    return materialize_steps(nodes.sparkSession, rebucket)


def _with_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Keep entries that can match another with the same ``key``, and add the bucket's ``leader`` and ``n_nodes``."""
    agg_exprs = [
        "max_by(node, centrality) AS leader",
        "count(*) AS n_nodes",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
    ]
    buckets = aggregate_for_skew_join(entries, "key", *agg_exprs).filter("n_nodes > 1")
    return entries.join(hint_shuffle_hash(buckets), "key").filter(
        "reach >= least_size AND size <= most_reach"
    )


def _deduplicate_group_members(entries: DataFrame) -> DataFrame:
    return entries.groupBy("leader", "node", "size").agg(F.max("reach").alias("reach"))


def _build_prefix_filter_entries(
    nodes: DataFrame, scheme: LSHScheme, n_shingles: int
) -> DataFrame:
    """Return an entry for each shingle that could be the rarest one its node shares with a similar node.

    In that case the overlap is limited to that shingle and more frequent ones, which bounds the entry's ``reach``
    (prefix and position filters; Xiao, Wang, Lin and Yu, 2008). A text with enough unique shingles has no entries.
    """

    def compute_shingles(texts: list[bytes]) -> pa.Array:
        return (
            shingle_sets(texts, scheme.shingle_words)
            .to_arrow()
            .view(pa.list_(pa.int64()))
        )

    sets = nodes.select(
        "node",
        "size",
        "centrality",
        map_texts("text", compute_shingles, "array<long>").alias("shingles"),
    )
    min_size = _min_match_size_sql(scheme)
    prefixes = materialize(
        sort_shared_by_frequency(sets, "node", "shingles", n_shingles).selectExpr(
            "node",
            "size",
            "centrality",
            f"slice(shingles, {min_size}, size) AS shingles",
        )
    )
    return (
        prefixes.selectExpr("*", "posexplode(shingles) AS (place, key)")
        .selectExpr(
            "node",
            "size",
            "centrality",
            f"{_max_match_size_sql(f'{min_size} + place', scheme)} AS reach",
            "key",
        )
        .filter(f"reach >= {min_size}")
    )


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to one of its group's ``n_blocks`` tiles, and replicate the leader to all of them."""
    blocks = "if(node = leader, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    assignments = f"transform({blocks}, block -> named_struct('tile', xxhash64(leader, block), 'side', node)) AS seats"
    return members.selectExpr("node", "node AS component", assignments)


def _build_unmatched_candidates(members: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Build candidates for comparing nodes outside a group's largest component with all of its members.

    Every member is on the build side (``side`` 0) of its own size class. Nodes outside the largest component are
    also on the probe side (``side`` 1) of each class they could match. ``venue`` is the blocking key: a size class
    within a group. Larger groups use narrower classes.
    """

    def size_class_sql(size: str) -> str:
        return f"floor(ln({size}) * least(n_blocks, {_MAX_SIZE_CLASS_RESOLUTION}))"

    component_loads = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    largest_components = materialize(
        component_loads.groupBy("leader").agg(
            F.max_by("component", "load").alias("component")
        )
    )
    unmatched = members.join(largest_components, ["leader", "component"], "left_anti")
    candidate_classes = f"explode(sequence({size_class_sql(_min_match_size_sql(scheme))}, {size_class_sql('reach')}))"
    build_side = members.selectExpr(
        "*", "0L AS side", f"{size_class_sql('size')} AS size_class"
    )
    probe_side = unmatched.selectExpr(
        "*", "1L AS side", f"{candidate_classes} AS size_class"
    )
    return build_side.unionByName(probe_side).withColumn(
        "venue", F.xxhash64("leader", "size_class")
    )


def _assign_block_pair_tiles(candidates: DataFrame) -> DataFrame:
    """Assign nodes to tiles, with one tile per pair of build and probe blocks that share a ``venue`` key."""
    node_block = "pmod(xxhash64(node), if(side = 0, n_host_blocks, n_guest_blocks))"
    opposite_blocks = "sequence(0, if(side = 0, n_guest_blocks, n_host_blocks) - 1)"
    tile = f"if(side = 0, xxhash64(venue, {node_block}, other), xxhash64(venue, other, {node_block}))"
    assignments = f"transform({opposite_blocks}, other -> named_struct('tile', {tile}, 'side', side)) AS seats"
    return candidates.selectExpr("node", "component", assignments)
