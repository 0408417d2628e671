"""Rent aggregates by location and rent outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.relational import join_null_safe
from leasemill.operators.statistics import exact_median
from leasemill.plans.market.posts import (
    DISTRICT_KEYS,
    HAS_DISTRICT,
    housed_posts,
    compute_rents_per_m2,
)
from leasemill.sources.workspace import materialize

MIN_POSTS_FOR_BENCHMARK = 5

_LOCATION_COLUMNS = ["city", "district", "ward"]
_GEO_LEVELS = ["all", *_LOCATION_COLUMNS]


def _rollup_by_location(
    df: DataFrame, group_keys: list[str], *aggregates: str
) -> DataFrame:
    """Aggregate by ``group_keys`` at the ward, district, city and overall levels, identified by ``geo_level``."""
    grouping_sets = [
        [*_LOCATION_COLUMNS[:depth], *group_keys] for depth in range(len(_GEO_LEVELS))
    ]
    depth = len(_LOCATION_COLUMNS) - sum(
        F.grouping(name).cast("int") for name in _LOCATION_COLUMNS
    )
    geo_level = F.lit(_GEO_LEVELS)[depth].alias("geo_level")
    return df.groupingSets(grouping_sets, *_LOCATION_COLUMNS, *group_keys).agg(
        geo_level, *map(F.expr, aggregates)
    )


def aggregate_rents_by_location(posts: DataFrame, houses: DataFrame) -> DataFrame:
    """Compute post and house counts, mean rent and exact median rents per ward, district and city, and overall."""
    post_rents = materialize(
        housed_posts(
            posts, houses, ["rental_price"], [*_LOCATION_COLUMNS, "room_area"]
        ).selectExpr(
            *_LOCATION_COLUMNS,
            "house_id",
            "if(rental_price > 0, double(rental_price), NULL) AS rent",
            "if(rental_price > 0 AND room_area > 0, rental_price / room_area, NULL) AS rent_per_m2",
        )
    )
    # Each house belongs to one ward, so distinct house counts are additive across wards.
    ward_totals = post_rents.groupBy(*_LOCATION_COLUMNS).agg(
        F.count("*").alias("posts"),
        F.countDistinct("house_id").alias("houses"),
        F.count("rent").alias("priced"),
        F.sum("rent").alias("rents"),
    )
    mean_rent = "try_divide(sum(rents), sum(priced)) AS mean_rent"
    supply = _rollup_by_location(
        ward_totals, [], "sum(posts) AS n_posts", "sum(houses) AS n_houses", mean_rent
    )

    measures = ["rent", "rent_per_m2"]
    geo_keys = ["geo_level", *_LOCATION_COLUMNS]
    frequencies = _rollup_by_location(
        post_rents.unpivot(_LOCATION_COLUMNS, measures, "measure", "value"),
        ["measure", "value"],
        "count(*) AS n",
    )
    medians = (
        exact_median(frequencies, [*geo_keys, "measure"], "value", weight="n")
        .groupBy(*geo_keys)
        .agg(
            *[
                F.expr(
                    f"max(median) FILTER (WHERE measure = '{name}') AS median_{name}"
                )
                for name in measures
            ]
        )
    )
    return join_null_safe(
        supply.select(*geo_keys, "n_posts", "n_houses", "mean_rent"),
        medians,
        geo_keys,
        "left",
    )


def compute_district_benchmarks(rents: DataFrame) -> DataFrame:
    """Return the median ``rent_per_m2`` as ``district_median`` for districts that meet the minimum sample size."""
    medians = exact_median(rents.filter(HAS_DISTRICT), DISTRICT_KEYS, "rent_per_m2")
    return medians.filter(medians.n_values >= MIN_POSTS_FOR_BENCHMARK).selectExpr(
        *DISTRICT_KEYS, "median AS district_median"
    )


def find_rent_outliers(
    posts: DataFrame, houses: DataFrame, factor: float = 4.0
) -> DataFrame:
    """Find posts whose rent per square metre is over ``factor`` times above ('high') or below ('low') the district median."""
    rents = materialize(compute_rents_per_m2(posts, houses))
    with_benchmarks = rents.join(
        materialize(compute_district_benchmarks(rents)), DISTRICT_KEYS
    )
    rent = with_benchmarks.rent_per_m2
    median = with_benchmarks.district_median
    direction = F.when(rent > median * factor, "high").when(
        rent < median / factor, "low"
    )
    flagged = with_benchmarks.select(
        "post_id", *DISTRICT_KEYS, rent, median, direction.alias("direction")
    )
    return flagged.filter("direction IS NOT NULL")
