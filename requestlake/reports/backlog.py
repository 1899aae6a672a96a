"""Backlog and resolution time reports. A request is open while its `closed_date` is null.

Requests are always pre-aggregated by day or duration before computing running totals. Window
partitions are therefore bounded by the date range, regardless of the volume per type or department.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    product,
    struct,
    try_divide,
    when,
)

from requestlake.functions.dates import day_of, days_between, days_to_close
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by, share_of_total
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize

PERCENTILES = (50, 90, 99)


def open_backlog_by_day(silver: DataFrame) -> DataFrame:
    """Return each department's opened, closed and backlog counts for every day with activity.

    A request whose closed date precedes its created date is treated as closed on the day it opened.
    """
    effective_close = when(
        isnotnull("closed_date"), greatest("created_date", "closed_date")
    )
    dates = array(day_of("created_date"), day_of(effective_close))
    events = silver.select(
        "owner_department", posexplode(dates).alias("slot", "activity_date")
    )
    daily_counts = (
        filter_non_null(events, ["activity_date"])
        .groupBy("owner_department", "activity_date")
        .agg(expr("count_if(slot = 0) AS opened"), expr("count_if(slot = 1) AS closed"))
    )
    cumulative_window = Window.partitionBy("owner_department").orderBy("activity_date")
    return daily_counts.withColumn(
        "backlog", expr("sum(opened - closed)").over(cumulative_window)
    )


def backlog_aging(silver: DataFrame, as_of: date) -> DataFrame:
    """Count each department's open requests by age band in days, with each band's oldest request."""
    age = days_between(lit(as_of), "created_date")
    band = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    band_counts = (
        silver.filter(isnull("closed_date"))
        .groupBy("owner_department", band.alias("age_band"))
        .agg(
            count("*").alias("open_requests"),
            F.min(struct("created_date", KEY))[KEY].alias("oldest_sr_number"),
        )
    )
    shares = share_of_total(
        band_counts, "open_requests", "pct_of_department", ["owner_department"]
    )
    return shares.select(
        "owner_department",
        "age_band",
        "open_requests",
        "pct_of_department",
        "oldest_sr_number",
    )


def close_time_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to close per type, exposing the tail that a mean hides.

    Uses the nearest-rank method: the smallest observed duration that covers the given share.
    """
    closed = filter_non_null(silver, ["closed_date"])
    histogram = count_by(closed, "sr_type", days_to_close().alias("days"), name="n")
    type_window = Window.partitionBy("sr_type")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("n").over(type_window.orderBy("days")),
            "total": F.sum("n").over(type_window),
        }
    )
    return cumulative_counts.groupBy("sr_type").agg(
        F.sum("n").alias("closed_requests"),
        *(
            expr(f"min(days) FILTER (WHERE reached * 100 >= total * {p}) AS p{p}_days")
            for p in PERCENTILES
        ),
        F.max("days").alias("max_days"),
    )


def late_open_requests(silver: DataFrame, as_of: date) -> DataFrame:
    """Return open requests older than the 90th percentile of days to close for their type.

    A global threshold would miss a late urgent repair and flag every tree planting. Types with
    no closed requests yet are excluded.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("sr_type").alias("of_type")
    thresholds = materialize(
        close_time_percentiles(silver).select(join_key, "p90_days")
    )
    days_open = days_between(lit(as_of), "created_date").alias("days_open")
    open_requests = silver.filter(isnull("closed_date")).select(
        KEY, "sr_type", "owner_department", days_open, join_key
    )
    joined = skew_join(open_requests, thresholds, ["of_type"], "inner")
    return joined.filter("days_open > p90_days").drop("of_type")


def closure_survival(silver: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each type still open, by days elapsed.

    Using only closed requests understates durations for a type whose slow cases are still open.
    Open requests are therefore right-censored at `as_of` and count as at risk until then.
    """
    end_date = coalesce(day_of("closed_date"), lit(as_of))
    durations = (
        silver.groupBy("sr_type", days_between(end_date, "created_date").alias("days"))
        .agg(count("*").alias("requests"), count("closed_date").alias("closed"))
        .filter("days >= 0")
    )
    type_window = Window.partitionBy("sr_type")
    at_risk = F.sum("requests").over(type_window.orderBy(desc("days")))
    risk_table = durations.select("sr_type", "days", at_risk.alias("at_risk"), "closed")
    open_share = product(expr("(at_risk - closed) / at_risk")).over(
        type_window.orderBy("days")
    )
    return risk_table.filter("closed > 0").withColumn("open_share", open_share)


def ward_response_index(silver: DataFrame) -> DataFrame:
    """Compare each ward's mean days to close with the citywide mean for the same mix of types.

    An index above 1 means slower service than expected for the ward's request types.
    """
    ward_type_totals = (
        silver.withColumn("days", days_to_close())
        .filter("days >= 0")
        .groupBy("ward", "sr_type")
        .agg(count("*").alias("n"), F.sum("days").alias("days"))
    )
    type_window = Window.partitionBy("sr_type")
    citywide_avg_days = F.sum("days").over(type_window) / F.sum("n").over(type_window)
    ward_stats = (
        ward_type_totals.withColumn("citywide", citywide_avg_days)
        .groupBy("ward")
        .agg(
            expr("sum(n) AS closed_requests"),
            expr("sum(days) / sum(n) AS avg_days"),
            expr("sum(n * citywide) / sum(n) AS expected_days"),
        )
    )
    return ward_stats.withColumn(
        "response_index", try_divide("avg_days", "expected_days")
    )
