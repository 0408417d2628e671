"""Time series of market activity, computed from the scrape log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasemill.functions.values import counter_value, stated_rent
from leasemill.operators.ordering import last_before, scan_in_order
from leasemill.operators.statistics import exact_median
from leasemill.plans.store.listings import VISIT_ORDER


def compute_monthly_median_rents(raw_listings: DataFrame) -> DataFrame:
    """Compute the median asking rent per city and month, using each posting's latest record in that month."""
    monthly_rents = (
        raw_listings.filter("posting_id IS NOT NULL")
        .groupBy(
            "posting_id",
            F.trunc(F.col("scraped_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.max_by(F.struct("city", "rental_price"), F.struct(*VISIT_ORDER)).alias(
                "last"
            )
        )
        .select(
            "last.city", "month_start", stated_rent("last.rental_price").alias("rent")
        )
    )
    medians = exact_median(
        monthly_rents.filter("city IS NOT NULL AND rent > 0"),
        ["city", "month_start"],
        "rent",
    )
    city_window = Window.partitionBy("city").orderBy("month_start")
    is_consecutive_month = (
        F.add_months(F.lag("month_start").over(city_window), 1) == medians.month_start
    )
    ratio = F.when(
        is_consecutive_month, medians["median"] / F.lag("median").over(city_window)
    )
    return medians.withColumn("ratio_to_previous", ratio).withColumnsRenamed(
        {"n_values": "n_postings", "median": "median_rent"}
    )


def count_daily_active_postings(raw_listings: DataFrame) -> DataFrame:
    """Count active, first-seen and last-seen postings per city and day.

    Each posting emits a start and an end event rather than one row per day. Active counts come from a
    running total of these events per city, forward-filled over days without events.
    """
    postings = (
        raw_listings.filter("posting_id IS NOT NULL")
        .groupBy("posting_id")
        .agg(
            F.max_by("city", "ingest_seq").alias("city"),
            F.min("scraped_at").cast("date").alias("first_day"),
            F.max("scraped_at").cast("date").alias("last_day"),
        )
    )
    daily_events = (
        postings.selectExpr(
            "city",
            "stack(2, first_day, 1, 0, last_day, 0, 1) AS (day, arrivals, departures)",
        )
        .groupBy("city", "day")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
    city_window = Window.partitionBy("city").orderBy("day")
    periods = daily_events.withColumns(
        {
            "staying": F.sum(daily_events.arrivals - daily_events.departures).over(
                city_window
            ),
            "until": F.coalesce(F.date_sub(F.lead("day").over(city_window), 1), "day"),
        }
    )
    return periods.withColumn(
        "market_date", F.explode(F.sequence("day", "until"))
    ).selectExpr(
        "city",
        "market_date",
        "staying + if(market_date = day, departures, 0) AS n_active",
        "if(market_date = day, arrivals, 0) AS n_new",
        "if(market_date = day, departures, 0) AS n_last_seen",
    )


def compute_weekly_view_gains(raw_listings: DataFrame) -> DataFrame:
    """Compute views gained per week and paid tier. A decrease is treated as a counter reset to zero."""
    view_counts = raw_listings.select(
        "posting_id",
        *VISIT_ORDER,
        "type_of_listing",
        counter_value("view_count").alias("views"),
    )
    view_counts = view_counts.filter("posting_id IS NOT NULL AND views IS NOT NULL")
    with_previous = scan_in_order(
        view_counts, VISIT_ORDER, ["posting_id"], earlier_views=last_before("views")
    )
    return (
        with_previous.filter("earlier_views IS NOT NULL")
        .groupBy(
            F.trunc(F.col("scraped_at").cast("date"), "week").alias("week_start"),
            "type_of_listing",
        )
        .agg(
            F.expr(
                "sum(if(views < earlier_views, views, views - earlier_views)) AS views_gained"
            ),
            F.expr("count(DISTINCT posting_id) AS n_postings"),
            F.expr("count_if(views < earlier_views) AS n_resets"),
        )
    )
