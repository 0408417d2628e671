"""Entry points that run each streaming job and return its final output.

``intake`` specifies an inbox to watch. By default the stored table is replayed instead, in several batches with
the job stopped and restarted between them. Given the ``target`` of an earlier run, a job resumes where that
run stopped. ``max_lateness`` bounds a job's state by dropping rows that arrive later than that threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.crawl.site import (
    FETCH_SUCCEEDED,
    filter_detail_pages,
    filter_index_fetches,
)
from leasemill.plans.market.posts import compute_rents_per_m2
from leasemill.plans.market.rents import compute_district_benchmarks
from leasemill.plans.store.listings import listing_store
from leasemill.presets import RENTAL_SITE, SiteConfig
from leasemill.schemas import LISTING_FIELDS
from leasemill.sources.tables import read_loaded_tables
from leasemill.sources.versions import publish_table
from leasemill.sources.workspace import materialize, new_output_path
from leasemill.streaming import crawl, market, prices

Transform = Callable[[DataFrame], DataFrame]
