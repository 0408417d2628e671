"""Shared Spark session and test data fixtures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from leasemill.catalog import JOBS
from leasemill.session import build_session
from leasemill.sources.workspace import materialize
from tests.helpers import data_dir
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.driver.memory": "2g",
        # Test tables are tiny, so the JVM's C1 compiler and small memory pages perform best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("leasemill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data folder of small tables with edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data folder of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(odd_dir, empty_dir):
    """Map dataset names to their data folders."""
    return {"odd": odd_dir, "empty": empty_dir, "sample": data_dir("sf0.001")}


@pytest.fixture(scope="module")
def job_runs(spark, folders, request):
    """Yield futures keyed by the ``job`` and ``tables`` parameters of each selected test in the module.

    Query planning dominates the runtime on tiny tables, so several jobs run concurrently.
    """

    def run_job(job, tables):
        return materialize(JOBS[job](spark, folders[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
