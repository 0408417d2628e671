"""Advertiser reports: poster portfolios, most viewed posts and relisted houses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.ordering import top_k_per_group
from leasemill.operators.statistics import exact_median
from leasemill.plans.market.posts import (
    DISTRICT_KEYS,
    HAS_DISTRICT,
    HAS_POST_ID,
    deduplicate_houses,
    deduplicate_posts,
    deduplicate_tags,
    housed_posts,
)
from leasemill.sources.workspace import materialize


def summarize_poster_portfolios(posts: DataFrame, houses: DataFrame) -> DataFrame:
    """Compute each poster's post, house, view and district counts, median rent, main city and market share."""
    poster_posts = deduplicate_posts(
        posts, "poster", "house_id", "views", "rental_price"
    ).filter("poster IS NOT NULL")
    poster_posts = materialize(
        poster_posts.join(
            deduplicate_houses(houses, *DISTRICT_KEYS).filter(HAS_DISTRICT),
            "house_id",
            "left",
        )
    )
    # Each house belongs to one city, so a poster's distinct house and district counts are additive across cities.
    by_city = poster_posts.groupBy("poster", "city").agg(
        F.count("*").alias("posts"),
        F.countDistinct("house_id").alias("houses"),
        F.countDistinct("district").alias("districts"),
        F.sum("views").alias("views"),
    )
    by_poster = by_city.groupBy("poster").agg(
        F.expr("sum(posts) AS n_posts"),
        F.expr("sum(houses) AS n_houses"),
        F.expr("coalesce(sum(views), 0) AS total_views"),
        F.expr("sum(districts) AS n_districts"),
        F.expr(
            "min_by(city, struct(-posts, city)) FILTER (WHERE city IS NOT NULL) AS main_city"
        ),
    )
    medians = exact_median(
        poster_posts.filter("rental_price > 0"), ["poster"], "rental_price"
    )
    return by_poster.join(medians, "poster", "left").selectExpr(
        "poster",
        "n_posts",
        "n_houses",
        "total_views",
        "median AS median_rent",
        "n_districts",
        "main_city",
        f"n_posts / {poster_posts.count()} AS market_share",
    )


def get_most_viewed_posts(
    posts: DataFrame, houses: DataFrame, post_amenity: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most viewed posts per district, with their rent and amenity names."""
    posts_with_views = housed_posts(
        posts, houses, ["views", "rental_price"], DISTRICT_KEYS
    ).filter(f"{HAS_POST_ID} AND views IS NOT NULL")
    top_posts = top_k_per_group(
        posts_with_views, DISTRICT_KEYS, [F.desc("views"), "post_id"], k, "view_rank"
    )
    return (
        top_posts.join(
            deduplicate_tags(post_amenity, "amenity_name"), "post_id", "left"
        )
        .groupBy(*DISTRICT_KEYS, "view_rank", "post_id", "views", "rental_price")
        .agg(
            F.array_join(F.sort_array(F.collect_set("amenity_name")), ",").alias(
                "amenities"
            )
        )
    )


def find_relisted_houses(posts: DataFrame) -> DataFrame:
    """Return houses with multiple posts and their rent range. ``posts`` must include ``address`` and ``city``."""
    price_filter = "FILTER (WHERE rental_price > 0)"
    return (
        posts.filter(f"{HAS_POST_ID} AND house_id IS NOT NULL")
        .groupBy("house_id", "address", "city")
        .agg(
            F.expr("count(*) AS n_posts"),
            F.expr("count(DISTINCT poster) AS n_posters"),
            F.expr(f"min(rental_price) {price_filter} AS min_rent"),
            F.expr(f"max(rental_price) {price_filter} AS max_rent"),
            F.expr(
                f"min_by(post_id, struct(rental_price, post_id)) {price_filter} AS cheapest_post_id"
            ),
        )
        .filter("n_posts > 1")
    )
