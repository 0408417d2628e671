"""Tests that tables survive failures, replays and reruns, and that cleanup removes only a job's own scratch data."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from leasemill.plans.crawl.queries import page_link_depth, page_link_rank
from leasemill.plans.store.queries import listing_feed_export
from leasemill.schemas import AMENITY_SCHEMA, LONG, TEXT, build_schema
from leasemill.sources.tables import create_tables
from leasemill.sources.versions import publish_tables, read_published
from leasemill.sources.workspace import (
    materialize,
    materialize_steps,
    scratch_scope,
    get_shared_folder,
)
from tests.helpers import assert_rows, table
from tests.odd_tables import write_tables

RECORD_SCHEMA = build_schema(id=TEXT, title=TEXT)


def make_records_df(spark, *rows):
    return table(spark, build_schema(seq=LONG, id=TEXT, title=TEXT), rows)


def inject_failure(df):
    return df.repartition(1).filter(
        F.assert_true(F.rand() < 0, "stopped half-way").isNull()
    )


def test_publish_tables_is_atomic(spark, tmp_path):
    old_df, new_df = spark.range(1), spark.range(2)
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish_tables({"a": old_df, "b": old_df}, str(tmp_path))
    with pytest.raises(Exception, match="stopped half-way"):
        publish_tables({"a": new_df, "b": inject_failure(new_df)}, str(tmp_path))
    # Simulate a killed job, which cannot clean up and leaves a version without a commit marker.
    new_df.write.parquet(f"{tmp_path}/0000000002-tables-{'0' * 32}/a")
    assert [df.count() for df in read_published(spark, str(tmp_path)).values()] == [
        1,
        1,
    ]
    publish_tables({"a": new_df, "b": new_df}, str(tmp_path))
    assert [df.count() for df in read_published(spark, str(tmp_path)).values()] == [
        2,
        2,
    ]


def test_reexport_overwrites_only_matching_date_partition(spark, tmp_path):
    def export(name, *days):
        rows = [
            {"ingest_seq": day, "scraped_at": datetime(2024, 4, day), "title": name}
            for day in days
        ]
        return listing_feed_export(
            spark, write_tables(tmp_path / name, raw_listings=rows), f"{tmp_path}/feed"
        )

    export("first", 1, 2)
    expected = [(date(2024, 4, 1), "first"), (date(2024, 4, 2), "second")]
    assert_rows(export("second", 2).select("scrape_date", "title"), expected)


def test_create_tables_preserves_and_registers_existing_tables(spark, tmp_path):
    path = create_tables(spark, {"amenity": AMENITY_SCHEMA}, str(tmp_path))["amenity"]
    assert spark.read.parquet(path).schema == AMENITY_SCHEMA
    table(spark, AMENITY_SCHEMA, [("AM1", "wifi", "Facilities")]).write.mode(
        "append"
    ).parquet(path)
    create_tables(spark, {"amenity": AMENITY_SCHEMA}, str(tmp_path), database="default")
    assert_rows(spark.sql("SELECT amenity_name FROM default.amenity"), [("wifi",)])


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = Path(urlsplit(materialize(outer_df).inputFiles()[0]).path)
        assert inner_file.exists() and inner_file.is_relative_to(
            urlsplit(get_shared_folder(spark)).path
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_shared_folder_falls_back_to_warehouse_dir(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        "leasemill.sources.workspace.SHARED_FOLDER_SETTING", "spark.never.set"
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert get_shared_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_materialize_steps_cleans_up_intermediate_data(spark):
    scratch_dir = Path(
        urlsplit(materialize(spark.range(1)).inputFiles()[0]).path
    ).parents[1]
    existing_dirs = set(scratch_dir.iterdir())
    result = materialize_steps(
        spark, lambda: materialize(materialize(spark.range(3)).filter("id > 0"))
    )
    assert len(set(scratch_dir.iterdir()) - existing_dirs) == 1
    assert result.count() == 2


@pytest.mark.parametrize("job", [page_link_depth, page_link_rank])
def test_graph_jobs_clean_up_intermediate_data(spark, odd_dir, job):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing_dirs = {file.parent for file in shared_dir.rglob("part-*")}
    result = job(spark, odd_dir)
    assert (
        len({file.parent for file in shared_dir.rglob("part-*")} - existing_dirs) == 1
    )
    assert result.count() > 0
