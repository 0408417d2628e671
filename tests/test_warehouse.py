"""Worked example data and idempotency and failure recovery tests for the warehouse jobs."""

import json

import pytest

from leasemill.expected_sql import build_expected_sql
from leasemill.plans.warehouse import queries
from leasemill.sources.versions import read_published
from tests.helpers import assert_matches_sql, assert_rows, run_duckdb, table
from tests.odd_tables import write_tables

COMMON_FIELDS = {
    "city": "Hồ Chí Minh",
    "title": "Cho thuê nhà",
    "poster": "An",
    "type_of_listing": "Tin",
    "view_count": "12",
}
FIELDS = "posting_id address district ward rental_price room_area bedrooms toilets description".split()
LE_LOI = ("12 Đường lê lợi, Quận 1", "Quận 1", "Phường 5")
VISITS = [
    ("101", *LE_LOI, "9 Triệu", "50 m2", "2 PN", "1 WC", ["hẻm xe hơi"]),
    ("102", *LE_LOI, "3.5 Triệu", "50.8 m2", None, "WC", ["wifi mạnh"]),
    (
        "103",
        "7 Hẻm 3",
        None,
        "Phường 2",
        "5 Triệu",
        "30 m2",
        "9 PN",
        "9 WC",
        ["gần chợ lớn"],
    ),
    (
        "104",
        "5 Ấp 2, Nhà Bè",
        "Huyện Nhà Bè",
        "Xã Phước",
        "Thỏa thuận",
        "80 m2",
        None,
        "3 WC",
        ["đừng ngần ngại"],
    ),
    ("105", None, "Quận 3", "Phường 7", "2500 Nghìn", "20 m2", "1 PN", "1 WC", []),
    (
        "101",
        *LE_LOI,
        "10 Triệu",
        "50 m2",
        "2 PN",
        "1 WC",
        ["Nhà có nội thất,", "máy lạnh và WiFi"],
    ),
]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    rows = [
        {"ingest_seq": seq, **COMMON_FIELDS, **dict(zip(FIELDS, visit, strict=True))}
        for seq, visit in enumerate(VISITS)
    ]
    return write_tables(tmp_path_factory.mktemp("example"), raw_listings=rows)


def test_house_append_recovers_from_interrupted_write_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    (tmp_path / "house" / "_temporary").mkdir(parents=True)
    queries.house_dimension_append(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        queries.house_dimension_append(spark, odd_dir, str(tmp_path)),
        "house_dimension_append",
        odd_dir,
    )


def test_merge_quarantines_null_post_ids_and_publishes_referenced_houses(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        queries.post_table_merge(spark, odd_dir, str(tmp_path))
    published = read_published(spark, str(tmp_path))
    union_sql = (
        f"FROM loaded_posts UNION FROM ({build_expected_sql('post_declared_table')})"
    )
    null_id_posts = run_duckdb(
        odd_dir, f"SELECT * EXCLUDE (house_id) FROM ({union_sql}) WHERE post_id IS NULL"
    )
    assert assert_rows(
        published["quarantine"].drop("house_id"), null_id_posts.fetchall()
    )
    posts_with_house_df = published["post"].filter(
        "action <> 'kept' AND house_id IS NOT NULL"
    )
    assert (
        posts_with_house_df.count()
        == posts_with_house_df.join(published["house"], "house_id").count()
        > 0
    )
