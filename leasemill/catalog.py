"""Registry of job entry points by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leasemill.plans.crawl import queries as crawl
from leasemill.plans.estimates import queries as estimates
from leasemill.plans.identity import queries as identity
from leasemill.plans.market import queries as market
from leasemill.plans.models import queries as models
from leasemill.plans.quality import queries as quality
from leasemill.plans.store import queries as store
from leasemill.plans.vocabulary import queries as vocabulary
from leasemill.plans.warehouse import queries as warehouse
from leasemill.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        crawl,
        store,
        warehouse,
        quality,
        market,
        vocabulary,
        identity,
        estimates,
        models,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
