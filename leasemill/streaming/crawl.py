"""Streaming crawl monitoring: request queue, fetch health metrics and latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.values import seconds_between
from leasemill.operators.links import with_url_key
from leasemill.plans.crawl.site import (
    FETCH_SUCCEEDED,
    extract_allowed_links,
    extract_index_page_number,
)
from leasemill.presets import RENTAL_SITE, SiteConfig
from leasemill.streaming.state import (
    deduplicate_within_batches,
    with_period_watermark,
    period_end,
)


def deduplicate_requests(
    pages: DataFrame, site: SiteConfig = RENTAL_SITE, state_ttl: timedelta | None = None
) -> DataFrame:
    """Keep the first link to each on-site URL per crawl, regardless of how far apart duplicates arrive.

    ``state_ttl`` bounds the state; it should exceed the crawl duration plus the maximum page lateness.
    """
    dedup_keys = ["crawl_no", "url_key"]
    columns = ["crawl_no", "url_key", "target_url", "page_id"]
    links = deduplicate_within_batches(
        extract_allowed_links(pages, site).select(*columns, "fetched_at"), dedup_keys
    )
    if state_ttl is None:
        return links.select(*columns).dropDuplicates(dedup_keys)
    minute = timedelta(minutes=1)
    watermarked = with_period_watermark(
        links.withColumn("minute", period_end("fetched_at", minute)),
        "minute",
        minute,
        state_ttl,
    )
    return watermarked.dropDuplicatesWithinWatermark(dedup_keys).select(*columns)


def compute_fetch_sizes(pages: DataFrame) -> DataFrame:
    """Return each fetch with its body replaced by the body size, ``n_bytes``."""
    return pages.select(
        "page_id", "fetched_at", "http_status", F.octet_length("html").alias("n_bytes")
    )


def aggregate_fetch_metrics(
    fetch_sizes: DataFrame, duration: str = "30 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Aggregate ``compute_fetch_sizes`` output into counts by outcome and total bytes per sliding ``fetched_at`` window."""
    metrics = {
        "n_fetches": "count(*)",
        "n_ok": f"count_if({FETCH_SUCCEEDED})",
        "n_client_error": "count_if(http_status BETWEEN 400 AND 499)",
        "n_server_error": "count_if(http_status BETWEEN 500 AND 599)",
        "n_no_response": "count_if(http_status IS NULL)",
        "html_bytes": "coalesce(sum(n_bytes), 0)",
    }
    windows = fetch_sizes.groupBy(F.window("fetched_at", duration, slide))
    aggregated = windows.agg(
        *[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()]
    )
    return aggregated.selectExpr("window.start AS window_start", *metrics)


def drop_detail_bodies(pages: DataFrame, site: SiteConfig = RENTAL_SITE) -> DataFrame:
    """Return successful fetches, with ``html`` set to null for all but index pages."""
    return pages.filter(FETCH_SUCCEEDED).withColumn(
        "html", F.when(extract_index_page_number(site).isNotNull(), F.col("html"))
    )


def join_requests_to_fetches(
    pages: DataFrame,
    site: SiteConfig = RENTAL_SITE,
    max_wait: timedelta = timedelta(minutes=30),
    max_lateness: timedelta | None = None,
    n_salts: int = 8,
) -> DataFrame:
    """Join each link to every successful fetch of its URL up to ``max_wait`` later.

    Either side may arrive first. The join key includes a time period, so a link matches only fetches in the
    same or next period. Within a period, a URL's links are salted across ``n_salts`` keys, and the narrow fetch
    rows are replicated for each salt. ``n_salts`` must not change while the same checkpoint is in use.
    """
    period = period_end("fetched_at", max_wait)
    next_period = F.timestamp_seconds(
        F.unix_seconds(period) + int(max_wait.total_seconds())
    )
    links = (
        extract_allowed_links(pages, site)
        .withColumn("period", F.explode(F.array(period, next_period)))
        .selectExpr(
            "url_key",
            "period",
            "page_id AS link_page_id",
            "pos",
            "fetched_at AS found_at",
        )
        .withColumn("salt", F.pmod(F.xxhash64("link_page_id", "pos"), F.lit(n_salts)))
    )
    fetches = (
        with_url_key(pages.filter(FETCH_SUCCEEDED), "url")
        .withColumn("period", period)
        .selectExpr("url_key", "period", "page_id AS fetch_page_id", "fetched_at")
        .withColumn("salt", F.expr(f"explode(sequence(0L, {n_salts - 1}))"))
    )
    links, fetches = (
        with_period_watermark(side, "period", 2 * max_wait, max_lateness)
        for side in (links, fetches)
    )
    found_at = F.col("found_at")
    fetched_at = F.col("fetched_at")
    within_max_wait = fetched_at.between(found_at, found_at + max_wait)
    matches = links.join(fetches, ["url_key", "period", "salt"]).filter(within_max_wait)
    wait_seconds = seconds_between(found_at, fetched_at).alias("wait_seconds")
    return matches.select(
        "link_page_id", "pos", "fetch_page_id", "url_key", wait_seconds
    )
