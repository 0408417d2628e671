"""Cluster postings and posters by shared values, and fuzzy-match houses by address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.graph import components_by_shared_value
from leasemill.operators.relational import drop_incomplete
from leasemill.operators.similarity import find_similar_texts
from leasemill.plans.market.posts import deduplicate_houses, deduplicate_posts
from leasemill.sources.workspace import materialize

_BLOCKING_KEYS = ["city", "district", "ward", "num_bedrooms", "room_area"]
_IDS_PER_LIST = 256


def _compute_component_stats(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component's ``lowest`` node, ``n_nodes`` and input ``n_rows``.

    Nodes are connected if they share a non-null ``value``. An isolated node forms its own component.
    """
    pairs = materialize(
        memberships.groupBy("node", "value").agg(F.count("*").alias("n_rows"))
    )
    nodes = pairs.groupBy("node").agg(F.sum("n_rows").alias("n_rows"))
    labeled_nodes = nodes.join(components_by_shared_value(pairs), "node", "left")
    members = materialize(
        labeled_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("lowest"),
        F.count("*").alias("n_nodes"),
        F.sum("n_rows").alias("n_rows"),
    )
    # Join to the materialized stats instead of using a window, so Spark can split a skewed component across tasks.
    return (
        members.drop("n_rows")
        .join(materialize(component_stats), "component")
        .drop("component")
    )


def cluster_postings_by_address(raw_listings: DataFrame) -> DataFrame:
    """Cluster postings that share a city and a numbered street address in any of their scrapes."""
    has_location = F.col("city").isNotNull() & F.col("address").rlike(r"\A[0-9]")
    location = F.when(
        has_location, F.struct("city", F.lower("address").alias("address"))
    )
    memberships = raw_listings.filter("posting_id IS NOT NULL").select(
        F.col("posting_id").alias("node"), location.alias("value")
    )
    clusters = _compute_component_stats(memberships)
    return clusters.selectExpr(
        "node AS posting_id", "lowest AS cluster_id", "n_nodes AS cluster_size"
    )


def cluster_posters_by_shared_houses(posts: DataFrame) -> DataFrame:
    """Cluster posters connected directly or transitively by advertising the same houses."""
    posts_with_poster = deduplicate_posts(posts, "poster", "house_id").filter(
        "poster <> ''"
    )
    networks = _compute_component_stats(
        posts_with_poster.selectExpr("poster AS node", "house_id AS value")
    )
    return networks.selectExpr(
        "node AS poster",
        "lowest AS network_id",
        "n_nodes AS n_posters",
        "n_rows AS n_posts",
    )


def find_near_duplicate_houses(houses: DataFrame) -> DataFrame:
    """Find house pairs with the same location, size and house number, and addresses within edit distance 2.

    Distances are computed between distinct addresses. To handle skew, each address's house ids are then hashed
    into small buckets and joined bucket by bucket, so the pairs for a frequent address are generated by many tasks.
    """
    block_keys = [*_BLOCKING_KEYS, "house_number"]
    complete_houses = drop_incomplete(
        deduplicate_houses(houses, "address", *_BLOCKING_KEYS)
    ).filter("address <> ''")
    normalized = complete_houses.withColumn("address", F.lower("address"))
    keyed_houses = materialize(
        normalized.withColumn("house_number", F.substring_index("address", " ", 1))
    )
    address_counts = materialize(keyed_houses.groupBy(*block_keys, "address").count())
    bucket_counts = address_counts.withColumn(
        "n_lists", F.ceil(F.col("count") / _IDS_PER_LIST)
    )
    id_buckets = materialize(
        keyed_houses.join(bucket_counts, [*block_keys, "address"])
        .groupBy(
            *block_keys,
            "address",
            F.expr("pmod(xxhash64(house_id), n_lists) AS list_no"),
        )
        .agg(F.collect_list("house_id").alias("ids"))
    )

    exact_matches = address_counts.filter("count > 1").selectExpr(
        *block_keys, "address AS text_a", "address AS text_b", "0 AS distance"
    )
    matches = exact_matches.unionByName(
        find_similar_texts(address_counts, block_keys, "address")
    )
    # Bucket pairs are small in bytes but explode into many rows, so set the partition count explicitly.
    n_partitions = int(houses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_a = id_buckets.selectExpr(
        *block_keys, "address AS text_a", "list_no AS list_a", "ids AS ids_a"
    )
    buckets_b = id_buckets.selectExpr(
        *block_keys, "address AS text_b", "list_no AS list_b", "ids AS ids_b"
    )
    pairs = (
        matches.join(
            bucket_counts.selectExpr(*block_keys, "address AS text_b", "n_lists"),
            [*block_keys, "text_b"],
        )
        .join(buckets_a, [*block_keys, "text_a"])
        .repartition(n_partitions, *block_keys, "text_a", "list_a")
        .withColumn("list_b", F.expr("explode(sequence(0, n_lists - 1))"))
        .join(buckets_b, [*block_keys, "text_b", "list_b"])
        .repartition(n_partitions, "ids_a", "ids_b")
        .selectExpr("explode(ids_a) AS id_a", "ids_b", "distance")
        .selectExpr("id_a", "explode(ids_b) AS id_b", "distance")
    )
    return pairs.filter("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS house_id_a",
        "greatest(id_a, id_b) AS house_id_b",
        "distance",
    )
