"""Amenity reports: prevalence by district, rent premiums and frequent itemsets."""

from __future__ import annotations

import json
import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leasemill.operators.ordering import group_sum, rows_before, scan_in_order
from leasemill.plans.market.posts import (
    DISTRICT_KEYS,
    HAS_DISTRICT,
    HAS_POST_ID,
    deduplicate_tags,
    housed_posts,
    compute_rents_per_m2,
)
from leasemill.sources.workspace import materialize, materialize_with_count

MAX_AMENITIES = 100_000


def compute_amenity_shares(
    posts: DataFrame, houses: DataFrame, post_amenity: DataFrame, amenity: DataFrame
) -> DataFrame:
    """Compute the share of each district's posts that offer each amenity, including unused amenities."""
    district_posts = materialize(
        housed_posts(posts, houses, [], DISTRICT_KEYS).filter(
            f"{HAS_POST_ID} AND {HAS_DISTRICT}"
        )
    )
    districts = district_posts.groupBy(*DISTRICT_KEYS).agg(
        F.count("*").alias("n_posts")
    )
    tagged_posts = district_posts.join(deduplicate_tags(post_amenity), "post_id")
    tag_counts = tagged_posts.groupBy(*DISTRICT_KEYS, "amenity_id").agg(
        F.count("*").alias("n_tagged")
    )

    # The report is a cross join of districts and amenities. Every task holds the full amenity table, so it must be small.
    amenity_rows = [row.asDict() for row in amenity.take(MAX_AMENITIES + 1)]
    if len(amenity_rows) > MAX_AMENITIES:
        raise ValueError(f"a matrix has room for {MAX_AMENITIES} amenities at most")
    district_amenities = districts.select(
        "*",
        F.inline(
            F.from_json(F.lit(json.dumps(amenity_rows)), ArrayType(amenity.schema))
        ),
    )
    matrix = district_amenities.join(
        tag_counts, [*DISTRICT_KEYS, "amenity_id"], "left"
    ).fillna(0, ["n_tagged"])
    return matrix.selectExpr(
        *DISTRICT_KEYS,
        *amenity.columns,
        "n_posts",
        "n_tagged",
        "n_tagged / n_posts AS share",
    )


def compute_rent_premiums(
    posts: DataFrame, houses: DataFrame, post_amenity: DataFrame, amenity: DataFrame
) -> DataFrame:
    """Compute the exact median rent per square metre of posts with and without each amenity, per city.

    Enumerating the posts without an amenity would require a cross join of posts and amenities. Instead,
    each city's posts are ranked once. The post at index ``i`` among those without an amenity then has rank
    ``i`` plus the number of posts with the amenity that are preceded by at most ``i`` posts without it.
    """
    rents = materialize(
        compute_rents_per_m2(posts, houses).filter("city IS NOT NULL").drop("district")
    )
    ranked_posts = materialize(
        scan_in_order(
            rents,
            ["rent_per_m2", "post_id"],
            ["city"],
            rank=rows_before(),
            n_posts=group_sum(F.lit(1)),
        )
    )
    group_keys = ["city", "amenity_id"]
    tagged_posts = materialize(
        ranked_posts.join(deduplicate_tags(post_amenity), "post_id").drop("post_id")
    )
    indexed_posts = scan_in_order(
        tagged_posts,
        ["rank"],
        group_keys,
        index=rows_before(),
        n_with=group_sum(F.lit(1)),
    )

    middle_ranks = [
        f"{i} + count_if(rank - index <= {i})"
        for i in ("(n_without - 1) div 2", "n_without div 2")
    ]
    amenity_stats = (
        indexed_posts.withColumn("n_without", F.expr("n_posts - n_with"))
        .groupBy(*group_keys, "n_with", "n_without")
        .agg(
            F.expr(
                "avg(rent_per_m2) FILTER (WHERE index IN ((n_with - 1) div 2, n_with div 2)) AS median_with"
            ),
            F.expr(f"array({', '.join(middle_ranks)}) AS middle_ranks"),
        )
    )
    measures = ["n_with", "n_without", "median_with"]
    medians = (
        amenity_stats.withColumn("rank", F.explode("middle_ranks"))
        .join(
            ranked_posts.select("city", "rank", "rent_per_m2"), ["city", "rank"], "left"
        )
        .groupBy(*group_keys, *measures)
        .agg(F.avg("rent_per_m2").alias("median_without"))
    )
    return medians.join(amenity, "amenity_id").selectExpr(
        *group_keys,
        "amenity_name",
        *measures,
        "median_without",
        "median_with / median_without AS premium",
    )


def find_frequent_amenity_sets(
    post_amenity: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find itemsets of two or more amenities that meet ``min_support`` among tagged posts, with their lift."""
    per_post = post_amenity.groupBy("post_id").agg(
        F.collect_set("amenity_id").alias("items")
    )
    baskets, n_tagged = materialize_with_count(per_post.select("items"))
    n_baskets = max(n_tagged, 1)
    # Subtract 0.5 from the minimum count so floating-point error cannot exclude an itemset exactly at the threshold.
    threshold = (math.ceil(min_support * n_baskets) - 0.5) / n_baskets
    itemsets = materialize(FPGrowth(minSupport=threshold).fit(baskets).freqItemsets)
    itemsets = itemsets.withColumn("support", itemsets.freq / n_baskets)

    item_supports = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS member", "support AS own_support"
    )
    members = itemsets.filter("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ',') AS amenity_ids",
        "size(items) AS set_size",
        "freq AS n_posts",
        "support",
        "explode(items) AS member",
    )
    return (
        members.join(item_supports, "member")
        .groupBy("amenity_ids", "set_size", "n_posts", "support")
        .agg((F.col("support") / F.product("own_support")).alias("lift"))
    )
