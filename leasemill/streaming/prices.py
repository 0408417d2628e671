"""Alerts on rent changes.

Each posting's last accepted rent is stored in a table rather than in per-key streaming state. Each micro-batch
can then be compared against it with batch operators, which distribute a hot key's records across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leasemill.functions.cleaning import scaled_amount
from leasemill.operators.ordering import max_before, scan_in_order
from leasemill.schemas import LONG, TEXT, TIME, build_schema
from leasemill.sources.store import KeyedStore
from leasemill.sources.workspace import materialize
from leasemill.streaming.runner import Schedule

LAST_RENT_SCHEMA = build_schema(posting_id=TEXT, scraped_at=TIME, rent=LONG)
PRICE_ALERT_SCHEMA = build_schema(
    ingest_seq=LONG, posting_id=TEXT, scraped_at=TIME, old_rent=LONG, new_rent=LONG
)


def get_in_order_rents(records: DataFrame, last_rents: DataFrame) -> DataFrame:
    """Return records scraped later than all earlier arrivals for their posting, with ``rent`` and ``old_rent``.

    ``last_rents`` holds each posting's last accepted record from earlier batches.
    """
    new_rents = records.select(
        "posting_id",
        "ingest_seq",
        "scraped_at",
        scaled_amount("rental_price").alias("rent"),
    )
    new_rents = new_rents.filter(
        "posting_id IS NOT NULL AND rent IS NOT NULL"
    ).withColumn("is_new", F.lit(True))
    previous_rents = last_rents.join(
        new_rents.select("posting_id").distinct(), "posting_id", "left_semi"
    )
    history = previous_rents.selectExpr(
        "posting_id", "last_seq AS ingest_seq", "scraped_at", "rent", "false AS is_new"
    )
    # The last accepted record has the latest scraped_at so far, with ties broken by earliest arrival.
    last_accepted = max_before(
        F.expr(
            "struct(scraped_at, NOT is_new AS is_old, ~ingest_seq AS earliness, rent)"
        )
    )
    with_last_accepted = scan_in_order(
        materialize(history.unionByName(new_rents)),
        ["is_new", "ingest_seq"],
        ["posting_id"],
        last=last_accepted,
    )
    accepted = with_last_accepted.filter(
        "is_new AND (last IS NULL OR scraped_at > last.scraped_at)"
    )
    return accepted.selectExpr(
        "ingest_seq", "posting_id", "scraped_at", "last.rent AS old_rent", "rent"
    )


def _open_alert_store(spark: SparkSession, folder: str) -> KeyedStore:
    return KeyedStore(spark, f"{folder}/alerts", PRICE_ALERT_SCHEMA, ["ingest_seq"])


def stream_price_alerts(
    records: DataFrame, schedule: Schedule, folder: str
) -> StreamingQuery:
    """Write an alert to ``folder`` for each rent change. Batches must arrive in ``ingest_seq`` order.

    Replays are idempotent: each batch upserts its alerts, keyed by source record, before updating the last rents.
    A replay between the two steps upserts the same alerts again; a replay after both produces no alerts.
    """
    alert_store = _open_alert_store(records.sparkSession, folder)
    last_rent_store = KeyedStore(
        records.sparkSession, f"{folder}/last_rents", LAST_RENT_SCHEMA, ["posting_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = materialize(get_in_order_rents(batch_df, last_rent_store.read()))
        changes = accepted.filter("rent <> old_rent").withColumnRenamed(
            "rent", "new_rent"
        )
        alert_store.upsert(changes.withColumn("batch_id", F.lit(batch_id)), "batch_id")
        last_rent_store.upsert(accepted, "ingest_seq")

    return schedule.for_each_batch(records, process_batch)


def read_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts that ``stream_price_alerts`` has written to ``folder``."""
    return _open_alert_store(spark, folder).read().select(*PRICE_ALERT_SCHEMA.names)
