"""Tests comparing the jobs over stored pages with a brute-force reference crawl."""

from collections import defaultdict

import pytest
from leasemill.plans.crawl import queries
from leasemill.plans.crawl.site import listings_from_pages
from leasemill.plans.estimates.queries import approx_unseen_links
from leasemill.schemas import SITE_PAGE_SCHEMA
from tests.brute_force import StoredSite, Tree, canonicalize_url, expected_store_rows
from tests.helpers import assert_rows, data_dir, run_duckdb, table
from tests.odd_tables import INDEX_URL, START, render_detail_html, render_index_html


@pytest.fixture(scope="module", params=["odd", "sample"])
def site(request, odd_dir):
    return StoredSite(odd_dir if request.param == "odd" else data_dir("sf0.01"))


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_detail_page_records(spark, site):
    expected = [(page["page_id"], *page["record"].values()) for page in site.details]
    assert assert_rows(queries.detail_page_records(spark, site.folder), expected)


def test_page_fields_by_selector(spark, site):
    expected = [
        (
            page_id,
            *Tree(html).record(queries.ARTICLE_FIELDS, queries.ARTICLE_LISTS).values(),
        )
        for page_id, html in run_duckdb(
            site.folder, "SELECT page_id, html FROM pages"
        ).fetchall()
    ]
    assert assert_rows(queries.page_fields_by_selector(spark, site.folder), expected)


def test_index_page_links(spark, site):
    expected = [
        (link.page["page_id"], link.pos, link.href, link.target) for link in site.links
    ]
    assert assert_rows(queries.index_page_links(spark, site.folder), expected)


def test_crawl_populates_store_idempotently(spark, site, tmp_path):
    for _ in range(2):
        store = queries.crawl_to_listing_store(spark, site.folder, str(tmp_path))
        assert assert_rows(store, expected_store_rows(site.linked_pages()))


@pytest.mark.parametrize(
    ("start", "end", "reached"),
    [(1, None, ["1", "2", "4"]), (2, 4, ["2", "4"]), (1, 1, ["1"]), (4, 2, ["4"])],
)
def test_crawl_respects_page_range_and_skips_missing_pages(spark, start, end, reached):
    rows = []
    for page_no in (1, 2, 4):
        rows.append(
            (
                -page_no,
                INDEX_URL.format(page_no),
                1,
                START,
                200,
                render_index_html([f"/p/{page_no}"]),
            )
        )
        detail_html = render_detail_html({"posting_id": str(page_no)})
        rows.append(
            (page_no, f"https://rent.example/p/{page_no}", 1, START, 200, detail_html)
        )
    records = listings_from_pages(
        table(spark, SITE_PAGE_SCHEMA, rows), start_page=start, end_page=end
    )
    assert sorted(record.posting_id for record in records.collect()) == reached


def test_page_link_depth(spark, site):
    graph = site.graph()
    depths = {canonicalize_url(page["url"]): 0 for page in site.indexes}
    queue = list(depths)
    for key in queue:
        for target in graph[key] - depths.keys():
            depths[target] = depths[key] + 1
            queue.append(target)
    assert assert_rows(
        queries.page_link_depth(spark, site.folder),
        [(key, depths.get(key)) for key in graph],
    )


def test_page_link_rank(spark, site):
    graph = site.graph()
    predecessors = {
        key: [source for source in graph if key in graph[source]] for key in graph
    }
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        dangling_share = sum(scores[key] for key in graph if not graph[key]) / len(
            graph
        )
        contributions = {
            key: sum(
                scores[source] / len(graph[source]) for source in predecessors[key]
            )
            for key in graph
        }
        scores = {
            key: 0.15 / len(graph) + 0.85 * (contributions[key] + dangling_share)
            for key in graph
        }
    expected = [(key, len(predecessors[key]), scores[key]) for key in graph]
    assert assert_rows(queries.page_link_rank(spark, site.folder), expected)


def test_seen_url_filter_has_no_false_negatives_and_few_false_positives(spark, site):
    latest_crawl_no = max(page["crawl_no"] for page in site.fetches)
    linked = {
        link.key for link in site.allowed if link.page["crawl_no"] == latest_crawl_no
    }
    seen = {
        canonicalize_url(page["url"])
        for page in site.pages
        if page["crawl_no"] < latest_crawl_no
    }
    rows = approx_unseen_links(spark, site.folder).collect()
    positives = {key for key, maybe_seen in rows if maybe_seen}
    assert sorted(key for key, _ in rows) == sorted(linked)
    assert positives >= linked & seen
    assert len(positives - seen) <= 0.02 * len(linked - seen) + 3
