"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from leasemill.catalog import JOBS
from leasemill.plans.identity.matching import find_near_duplicate_houses
from leasemill.plans.market.posts import housed_posts
from leasemill.plans.models.districts import join_postings_to_rules
from leasemill.plans.store.listings import build_listing_snapshot
from leasemill.plans.warehouse import tables
from leasemill.plans.warehouse.cleaning import get_valid_listings
from leasemill.sources.tables import read_table
from leasemill.sources.workspace import materialize_bucketed
from tests.helpers import physical_plan

# Thresholds low enough for a few thousand rows to trigger AQE skew join handling.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", physical_plan(df)))
        )
    )


def test_tagging_avoids_python_udfs_shuffles_once_and_prunes_columns(
    spark, configure, odd_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    bridge = tables.build_post_amenity_table(
        get_valid_listings(
            build_listing_snapshot(read_table(spark, odd_dir, "raw_listings"))
        )
    )
    assert "Python" not in physical_plan(bridge)
    assert physical_plan(bridge).count("Exchange hashpartitioning") == 1
    assert get_scanned_columns(bridge) == {
        "ingest_seq",
        "posting_id",
        "district",
        "ward",
        "poster",
        "description",
    }


def test_tag_audit_avoids_python_udfs(spark, odd_dir):
    assert "Python" not in physical_plan(JOBS["tag_rule_audit"](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["top_viewed_posts", "district_key_terms", "comparable_posts"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(JOBS[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["post_declared_table", "rent_by_location_rollup", "district_amenity_matrix"],
)
def test_no_cross_join_or_single_partition_exchange(spark, odd_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        physical_plan(JOBS[name](spark, odd_dir)),
    )


def test_hot_house_id_triggers_skew_join(spark, configure):
    configure(SKEW_JOIN_SETTINGS)
    posts = spark.range(20_000).selectExpr(
        "md5(string(id)) AS post_id", "if(id < 12000, 0, id) AS house_id"
    )
    houses = spark.range(20_000).selectExpr("id AS house_id", "string(id) AS city")
    joined = housed_posts(posts, houses, [], ["city"])
    assert len(joined.collect()) == 20_000
    assert "skew=true" in physical_plan(joined)


def test_bucketed_table_joins_without_shuffle_and_leaves_no_catalog_entry(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = materialize_bucketed(spark.range(100), "id").join(spark.range(50), "id")
    assert physical_plan(joined).count("Exchange") == 1
    assert joined.count() == 50
    assert not spark.catalog.listTables(pattern="leasemill*")


def count_rows_per_partition(df):
    return [
        n_rows
        for _, n_rows in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_duplicate_pairs_for_hot_address_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    constant_columns = [
        f"'1' AS {name}"
        for name in ("address", "city", "district", "ward", "num_bedrooms", "room_area")
    ]
    partition_sizes = count_rows_per_partition(
        find_near_duplicate_houses(
            spark.range(2_000).selectExpr("string(id) AS house_id", *constant_columns)
        )
    )
    assert sum(partition_sizes) == 2_000 * 1_999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_feature_shared_by_all_postings_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    postings = spark.range(0, 8_000, 1, 8).selectExpr(
        "'train' AS data_split", "'1' AS district", "array(0L) AS clues"
    )
    assert count_rows_per_partition(join_postings_to_rules(postings)) == [1_000] * 8
