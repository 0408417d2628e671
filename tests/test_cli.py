"""Tests for the command-line interface."""

import json

import pytest

from leasemill import cli
from leasemill.catalog import JOBS
from tests.helpers import assert_rows, table
from tests.odd_tables import render_detail_html, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_crawl_with_custom_site_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    pages = [
        {
            "page_id": 1,
            "url": "http://homes.test/3",
            "http_status": 200,
            "html": "<li><a href=ad-9>",
        },
        {
            "page_id": 2,
            "url": "http://homes.test/ad-9",
            "http_status": 200,
            "html": render_detail_html({"posting_id": "9"}),
        },
    ]
    site_config = {
        "index_url_prefix": "http://homes.test/",
        "allowed_domains": ["homes.test"],
        "link_selector": "//a/@href",
    }
    (tmp_path / "site.json").write_text(json.dumps(site_config))
    options = f"--site {tmp_path}/site.json --start-page 3 --target {tmp_path}/store --output {tmp_path}/result"
    cli.main(
        [
            "crawl_to_listing_store",
            write_tables(tmp_path / "in", site_pages=pages),
            *options.split(),
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").select("posting_id", "last_seq"),
        [("9", 2)],
    )
