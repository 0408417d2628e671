"""Find each post's nearest priced comparables without a self-join of all posts in a ward.

A cell groups posts with the same ward, bedroom count and area. These posts rank candidates identically,
so candidates are selected once per cell, and each post then filters out those for its own house.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.ordering import top_k_per_group
from leasemill.operators.relational import drop_null_rows
from leasemill.plans.market.posts import housed_posts
from leasemill.sources.workspace import materialize

_GROUP = ["city", "district", "ward", "num_bedrooms"]
_CELL_KEYS = [*_GROUP, "room_area"]


def _collect_offers_by_cell(posts: DataFrame, k: int) -> DataFrame:
    """Collect each cell's first ``2 * k`` priced posts into ``offers``, or null if it has none.

    Each house contributes at most ``k`` offers, so a full list still has ``k`` after any one house is excluded.
    """
    top_per_house = top_k_per_group(
        posts.filter("rental_price > 0"), ["house_id"], ["post_id"], k, "house_rank"
    )
    top_per_cell = top_k_per_group(
        top_per_house, _CELL_KEYS, ["post_id"], 2 * k, "cell_rank"
    )
    offers = top_per_cell.select(
        *_CELL_KEYS,
        F.struct("room_area", "post_id", "house_id", "rental_price").alias("offer"),
    )
    return (
        offers.unionByName(posts.select(*_CELL_KEYS), allowMissingColumns=True)
        .groupBy(*_CELL_KEYS)
        .agg(F.when(F.count("offer") > 0, F.collect_list("offer")).alias("offers"))
    )


def _select_candidates_by_cell(cells: DataFrame, k: int) -> DataFrame:
    """Select the ``2 * k`` offers closest in area from each cell and its ``k`` nearest priced cells on either side.

    Each window partition has one row per distinct area, regardless of the number of posts.
    """
    window_clause = f"OVER (PARTITION BY {', '.join(_GROUP)} ORDER BY room_area)"
    neighbor_exprs = [
        f"{func}(offers, {offset}) IGNORE NULLS {window_clause}"
        for func in ("lag", "lead")
        for offset in range(1, k + 1)
    ]
    candidates = cells.selectExpr(
        *_CELL_KEYS,
        f"flatten(array_compact(array(offers, {', '.join(neighbor_exprs)}))) AS pool",
    )
    sorted_offers = F.expr(
        """sort_array(transform(pool, offer -> struct(
            abs(offer.room_area - room_area) AS area_gap, offer.post_id, offer.house_id, offer.rental_price)))"""
    )
    return candidates.select(
        *_CELL_KEYS, F.slice(sorted_offers, 1, 2 * k).alias("shortlist")
    )


def find_nearest_comparables(
    posts: DataFrame, houses: DataFrame, k: int = 3
) -> DataFrame:
    """Find each post's ``k`` nearest priced posts by area, among other houses with the same ward and bedroom count."""
    posts_with_area = housed_posts(posts, houses, ["rental_price"], _CELL_KEYS).filter(
        "room_area > 0"
    )
    valid_posts = materialize(drop_null_rows(posts_with_area, ["post_id", *_GROUP]))
    top_k_expr = (
        f"slice(filter(shortlist, offer -> offer.house_id <> house_id), 1, {k})"
    )
    return (
        valid_posts.join(
            _select_candidates_by_cell(_collect_offers_by_cell(valid_posts, k), k),
            _CELL_KEYS,
        )
        .selectExpr("post_id", f"posexplode({top_k_expr}) AS (place, offer)")
        .selectExpr(
            "post_id",
            "place + 1 AS match_rank",
            "offer.post_id AS comparable_post_id",
            "offer.area_gap",
            "offer.rental_price AS comparable_rent",
        )
    )
