"""Test the reports on small inputs against hand-calculated results."""

import unicodedata
from datetime import date, datetime

import pytest

from leasemill.catalog import JOBS
from tests.helpers import assert_rows
from tests.odd_tables import write_tables

MILLION = 1_000_000
PLACE = {"city": "A", "district": " 1", "ward": " 2"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def make_house(house_id, room_area=10, **fields):
    return {
        "house_id": house_id,
        "room_area": room_area,
        "num_bedrooms": 2,
        **PLACE,
        **fields,
    }


def post(post_id, rental_price, house_id="h", **fields):
    return {
        "post_id": post_id,
        "rental_price": rental_price,
        "house_id": house_id,
        **fields,
    }


def make_tags(**posts_by_amenity):
    return [
        {"post_id": post_id, "amenity_id": amenity_id}
        for amenity_id, post_ids in posts_by_amenity.items()
        for post_id in post_ids
    ]


def make_visits(columns, *rows):
    """Build raw listings in ingestion order with valid defaults; pass ``scraped_at`` as (month, day) in 2024."""
    defaults = {
        "city": "A",
        "district": "Quận 1",
        "ward": "Phường 2",
        "poster": "An",
        "scraped_at": (4, 1),
    }
    records = [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        record
        | {"ingest_seq": 10 * seq, "scraped_at": datetime(2024, *record["scraped_at"])}
        for seq, record in enumerate(records)
    ]


def test_rent_premium_interpolates_median_and_requires_posts_with_and_without_amenity(
    run,
):
    posts = list(map(post, "abbcdef", (100, 400, 400, 50, 100, 900, 0)))
    result = run(
        "amenity_rent_premium",
        loaded_posts=posts,
        loaded_houses=[make_house("h")] * 2,
        loaded_post_amenities=make_tags(some="abbf", all="abcde", retired="a"),
        loaded_amenities=[
            {"amenity_id": name, "amenity_name": name.upper()}
            for name in ("some", "all", "unused")
        ],
    )
    assert_rows(
        result,
        [
            ("A", "some", "SOME", 2, 3, 25.0, 10.0, 2.5),
            ("A", "all", "ALL", 5, 0, 10.0, None, None),
        ],
    )


def test_itemset_with_exactly_two_percent_support_is_frequent(run):
    all_post_ids = [str(i) for i in range(100)]
    result = run(
        "amenity_frequent_sets",
        loaded_post_amenities=make_tags(a=all_post_ids, b="0123", c="011", d="0"),
    )
    pairs = [
        ("a,b", 2, 4, 0.04, 1.0),
        ("a,c", 2, 2, 0.02, 1.0),
        ("b,c", 2, 2, 0.02, 25.0),
    ]
    assert_rows(result, [*pairs, ("a,b,c", 3, 2, 0.02, 25.0)])


def test_comparables_use_priced_posts_of_other_houses_and_break_ties_by_id(run):
    houses = [
        make_house("h", 50),
        make_house("less", 45),
        make_house("more", 55),
        make_house("far", 90),
        make_house("x", 50, num_bedrooms=3),
    ]
    posts = [
        post("me", None),
        post("twin", 1),
        post("9", 2, "less"),
        post("10", 3, "more"),
        post("f", 4, "far"),
    ]
    posts += [post("g", 5, "far"), post("x", 6, "x")]
    result = run("comparable_posts", loaded_houses=houses, loaded_posts=posts)
    expected_for_unpriced_post = [
        ("me", 1, "10", 5, 3),
        ("me", 2, "9", 5, 2),
        ("me", 3, "f", 40, 4),
    ]
    expected_for_large_house = [
        ("f", 1, "10", 35, 3),
        ("f", 2, "twin", 40, 1),
        ("f", 3, "9", 45, 2),
    ]
    assert_rows(
        result.filter("post_id IN ('me', 'f', 'x')"),
        expected_for_unpriced_post + expected_for_large_house,
    )


def test_outliers_strictly_exceed_factor_of_four_and_require_five_posts_per_district(
    run,
):
    # The median is 8 per square metre, so 20 and 320 are exactly at the outlier thresholds.
    posts = [post(str(rent), rent) for rent in (10, 20, 60, 100, 320, 330)]
    small_district_posts = [
        post(f"few{i}", rent, "other") for i, rent in enumerate((10, 10, 10, 9_000))
    ]
    result = run(
        "rent_outliers",
        loaded_posts=posts + small_district_posts * 2,
        loaded_houses=[make_house("h"), make_house("other", city="B")],
    )
    assert_rows(
        result,
        [("10", "A", " 1", 1.0, 8.0, "low"), ("330", "A", " 1", 33.0, 8.0, "high")],
    )


def test_portfolios_count_unmatched_house_ids_and_break_ties_by_name(run):
    portfolio_posts = [
        post("1", 10, "b", poster="An", views=5),
        post("2", 30, poster="An"),
        post("3", 0, "lost", poster="An"),
    ]
    posts = [
        *portfolio_posts,
        portfolio_posts[0],
        post("4", None, None, poster=""),
        post("5", 10),
    ]
    result = run(
        "poster_portfolios",
        loaded_posts=posts,
        loaded_houses=[make_house("h"), make_house("b", city="B")],
    )
    assert_rows(
        result,
        [("An", 3, 3, 5, 20.0, 2, "A", 0.75), ("", 1, 0, 0, None, 0, None, 0.25)],
    )


def test_relisted_houses_compare_posters_exactly_and_ignore_missing_rents(run):
    listings = [
        ("9", "1 A", "An", "5"),
        ("10", "1 A", "an", "5"),
        ("11", "1 A", "An", "7"),
        ("12", "1 A", "An", "0"),
    ]
    listings += [
        ("20", "2 B", "An", "?"),
        ("21", "2 B", "An", None),
        ("30", "3 C", "An", "5"),
        (None, "3 C", "An", "5"),
    ]
    raw = make_visits(
        "posting_id address poster rental_price room_area bedrooms toilets",
        *[(*listing, *"911") for listing in listings],
    )
    expected_priced_house = ("H100", "1 A", "A", 4, 2, 5 * MILLION, 7 * MILLION, "10")
    assert_rows(
        run("relisted_houses", raw_listings=raw),
        [expected_priced_house, ("H101", "2 B", "A", 2, 1, None, None, None)],
    )


def test_rent_trend_deduplicates_postings_per_month_and_has_null_ratio_after_gap(run):
    raw = make_visits(
        "posting_id scraped_at rental_price",
        *[
            ("1", (4, 30), "9 Triệu"),
            ("1", (4, 30), "1 Triệu"),
            ("1", (4, 2), "50 Triệu"),
            ("2", (4, 9), "3 Triệu"),
        ],
        *[
            ("1", (5, 1), "2,5 Triệu"),
            ("2", (5, 1), "8 Triệu"),
            ("2", (5, 2), "Thỏa thuận"),
        ],
        ("1", (7, 1), "800 Nghìn"),
    )
    monthly_metrics = [(4, 2, 2e6, None), (5, 1, 2.5e6, 1.25), (7, 1, 8e5, None)]
    expected = [
        ("A", date(2024, month, 1), *metrics) for month, *metrics in monthly_metrics
    ]
    assert_rows(run("monthly_rent_trend", raw_listings=raw), expected)


def test_daily_active_listings_use_inclusive_bounds_and_include_zero_count_days(run):
    raw = make_visits(
        "posting_id scraped_at city",
        ("1", (4, 2), "B"),
        ("1", (4, 1), None),
        ("2", (4, 4), None),
    )
    daily_counts = [(1, 1, 1, 0), (2, 1, 0, 1), (3, 0, 0, 0), (4, 1, 1, 1)]
    expected = [(None, date(2024, 4, day), *counts) for day, *counts in daily_counts]
    assert_rows(run("daily_active_listings", raw_listings=raw), expected)


def test_view_growth_uses_scrape_order_and_handles_counter_resets(run):
    # 1 April 2024 was a Monday. In scrape order the view counts are 900, 1200, 1200, 30 and 50.
    counts = [
        ((4, 7), "1.200"),
        ((4, 1), "900"),
        ((4, 8), "1 200"),
        ((4, 9), "30"),
        ((4, 9), "x"),
        ((4, 9), "50"),
    ]
    raw = make_visits(
        "posting_id scraped_at view_count",
        *[("1", *count) for count in counts],
        ("2", (4, 9), "7"),
    )
    expected = [(date(2024, 4, 1), None, 300, 1, 0), (date(2024, 4, 8), None, 50, 1, 1)]
    assert_rows(run("weekly_view_growth", raw_listings=raw), expected)


def test_late_arriving_record_splits_version_interval(run):
    raw = make_visits(
        "posting_id scraped_at title",
        *[("1", (4, day), "old") for day in (1, 1, 5)],
        ("1", (4, 3), None),
    )
    history_df = run("listing_version_history", raw_listings=raw)
    intervals_df = history_df.selectExpr(
        "version_no", "title", "day(valid_from)", "day(valid_to)", "n_scrapes"
    )
    assert_rows(
        intervals_df, [(1, "old", 1, 3, 2), (2, None, 3, 5, 1), (3, "old", 5, None, 1)]
    )


def test_patch_fills_nulls_and_empty_arrays_but_not_empty_strings(run):
    rows = [("1", "t", "a", ["d"]), ("1", None, "", []), (None, "", "", [])]
    patched_df = run(
        "listing_store_patch",
        raw_listings=make_visits("posting_id title address description", *rows),
    )
    assert_rows(
        patched_df.select("title", "address", "description", "n_recovered"),
        [("t", "", ["d"], 2)],
    )


def test_fill_sources_skip_rejected_listings(run):
    rows = [
        ("1", None, "1", "An"),
        (None, "2", "2", "An"),
        ("3", "9", "9", None),
        ("4", "PN", "4", "An"),
    ]
    raw = make_visits(
        "posting_id bedrooms toilets poster", *rows, ("5", None, None, "An"), rows[0]
    )
    bedroom_fills = [("1", None, None, None), ("4", 2, None, 1), ("5", 2, None, 2)]
    expected = [
        (post_id, "num_bedrooms", *source) for post_id, *source in bedroom_fills
    ]
    assert_rows(
        run("room_fill_sources", raw_listings=raw),
        [*expected, ("5", "num_toilets", 4, "4", 1)],
    )


def test_keyword_candidates_are_new_frequent_bigrams_with_high_lift(run):
    # Each listing has two words (one bigram), giving 100 bigrams and 200 words in total.
    texts = (
        ["hồ bơi"] * 5
        + ["máy lạnh"] * 5
        + ["lò sưởi"] * 4
        + ["tầng 3"] * 5
        + ["nhà đẹp"] * 81
    )
    raw = make_visits(
        "posting_id description", *[(str(i), [text]) for i, text in enumerate(texts)]
    )
    assert_rows(run("keyword_candidates", raw_listings=raw), [("hồ bơi", 5, 80.0)])


def test_negation_scope_covers_list_items_and_ends_at_clause_boundary(run):
    negated_by_description = {
        ("Nuôi thú cưng: không", "Wifi miễn phí"): [],
        ("học viện hàng không gần chợ",): [],
        ("không có wifi và máy lạnh",): ["wifi", "máy lạnh"],
        ("không bao gồm nội thất",): ["nội thất"],
        ("Chưa có bãi xe hay thang máy, có wifi",): ["thang máy"],
        ("không có wifi và gần chợ nhưng có tủ áo",): ["wifi"],
        ("không có wifi riêng", "dùng wifi chung"): [],
        ("không chung chủ và ban công rộng",): [],
        ("Wifi: không. Ban công: không gian rộng",): ["wifi"],
        ("nha khong co wifi",): ["wifi"],
        ("không " + "có " * 20_000 + "x và " * 20_000 + ". wifi",): [],
    }
    raw = make_visits(
        "posting_id description",
        *[
            (str(i), list(description))
            for i, description in enumerate(negated_by_description)
        ],
    )
    expected = [
        (str(i), amenity)
        for i, amenities in enumerate(negated_by_description.values())
        for amenity in amenities
    ]
    assert_rows(run("negated_amenity_tags", raw_listings=raw), expected)


def test_place_names_are_matched_within_parent_and_distinguished_by_diacritics(run):
    canonical_ward = "Phường Tân Thành"
    other_ward = "Phường Tân Thạnh"
    decomposed = unicodedata.normalize("NFD", canonical_ward)
    unaccented = "Phuong Tan Thanh"
    wards = {
        "A": [canonical_ward, canonical_ward, decomposed, *[unaccented] * 3],
        "B": [other_ward],
    }
    wards["C"] = [
        canonical_ward,
        canonical_ward,
        canonical_ward.upper(),
        other_ward,
        unaccented,
    ]
    raw = make_visits(
        "city ward", *[(city, ward) for city, names in wards.items() for ward in names]
    )
    expected = [
        ("a / quan 1", decomposed, 1),
        ("a / quan 1", unaccented, 3),
        ("c / quan 1", canonical_ward.upper(), 1),
    ]
    variants = [
        ("ward", parent, spelling, canonical_ward, n_records)
        for parent, spelling, n_records in expected
    ]
    assert_rows(run("place_name_variants", raw_listings=raw), variants)
