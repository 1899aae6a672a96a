"""The standard gold reporting tables.

All five aggregate tables derive from *partial aggregates*: sums per table and group, computed in a
single scan of silver. Unlike means and percentages, these can be added and subtracted, which makes
an incremental refresh exact.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from requestlake.functions.dates import days_to_close
from requestlake.functions.ratios import rounded_ratio
from requestlake.operators.ranking import descending_order, share_of_total

_SUM_COLUMNS = ("requests", "still_open", "days_to_close")


@dataclass(frozen=True)
class Aggregate:
    """A gold table definition: SQL grouping and filter, and a finalizer for partial aggregates."""

    group: str
    count_column: str
    layout: Callable[[DataFrame], DataFrame]
    covers: str = "true"


def _mean_days() -> Column:
    return rounded_ratio(col("days_to_close"), col("requests"))


def _counts_by(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.selectExpr(
        f"group_value AS {column}", "requests AS request_count"
    )


def _response_times(rows: DataFrame) -> DataFrame:
    return rows.withColumn("avg_days_to_close", _mean_days()).selectExpr(
        "group_value AS sr_type", "avg_days_to_close", "requests AS total_requests"
    )


def _status_shares(rows: DataFrame) -> DataFrame:
    return share_of_total(_counts_by("status")(rows), "request_count")


def _days(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "CAST(group_value AS date) AS request_date",
        "requests AS requests_created",
        "still_open",
    )


AGGREGATES = {
    "requests_by_ward": Aggregate("ward", "request_count", _counts_by("ward")),
    "requests_by_type": Aggregate("sr_type", "request_count", _counts_by("sr_type")),
    "response_time_by_type": Aggregate(
        "sr_type", "total_requests", _response_times, covers="closed_date IS NOT NULL"
    ),
    "resolution_rate": Aggregate("status", "request_count", _status_shares),
    "daily_volume": Aggregate("string(date(created_date))", "requests_created", _days),
}
GEO_POINTS = "geo_points"
GOLD_TABLES = (*AGGREGATES, GEO_POINTS)


def compute_partial_aggregates(
    silver: DataFrame, tables: Iterable[str] = AGGREGATES, weight: str = "1"
) -> DataFrame:
    """Compute sums per `table_name` and `group_value`, weighted by the SQL expression `weight`."""
    group_structs = [
        struct(
            lit(name).alias("table_name"),
            expr(f"{AGGREGATES[name].group} AS group_value"),
            expr(f"{AGGREGATES[name].covers} AS covered"),
        )
        for name in tables
    ]
    exploded = silver.select(
        inline(array(*group_structs)),
        expr(weight).alias("weight"),
        days_to_close().alias("days"),
    )
    return (
        exploded.filter("covered")
        .groupBy("table_name", "group_value")
        .agg(
            expr("sum(weight) AS requests"),
            expr("sum(if(days IS NULL, weight, 0)) AS still_open"),
            expr("sum(weight * coalesce(days, 0)) AS days_to_close"),
        )
    )


def merge_partial_aggregates(partials: DataFrame, delta: DataFrame) -> DataFrame:
    """Add `delta` to the partial aggregates, dropping groups with no remaining requests."""
    groups = partials.unionByName(delta).groupBy("table_name", "group_value")
    return groups.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).filter(
        "requests > 0"
    )


def finalize_aggregate(partials: DataFrame, name: str) -> DataFrame:
    """Build the aggregate table `name` from its rows in `partials`."""
    return AGGREGATES[name].layout(partials.filter(col("table_name") == name))


def requests_by_ward(silver: DataFrame) -> DataFrame:
    """Count requests per ward, including `Unknown`."""
    return _aggregate(silver, "requests_by_ward")


def requests_by_type(silver: DataFrame) -> DataFrame:
    """Count requests per type."""
    return _aggregate(silver, "requests_by_type")


def response_time_by_type(silver: DataFrame) -> DataFrame:
    """Return the mean days to close and request count per type, for closed requests only."""
    return _aggregate(silver, "response_time_by_type")


def resolution_rate(silver: DataFrame) -> DataFrame:
    """Return the count and percentage of requests in each status."""
    return _aggregate(silver, "resolution_rate")


def daily_volume(silver: DataFrame) -> DataFrame:
    """Count requests created per day, and those with a null `closed_date` regardless of status."""
    return _aggregate(silver, "daily_volume")


def geo_points(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a map point for every request that has both coordinates."""
    with_location = silver.filter("NOT is_missing_location")
    return with_location.select(
        "sr_type", "ward", "latitude", "longitude", "status", *extra_columns
    )


def dashboard_feed(silver: DataFrame) -> DataFrame:
    """Return the five aggregates as rows of `report`, `position`, `label` and `measure`.

    Stored tables are unordered, so `position` records the sort order: by date for the daily
    volume, and by descending measure for the others.
    """
    report = col("report")
    partials = compute_partial_aggregates(silver).withColumnsRenamed(
        {"table_name": "report", "group_value": "label"}
    )
    measure = when(report == "response_time_by_type", _mean_days()).otherwise(
        col("requests")
    )
    sort_value = when(report != "daily_volume", col("measure"))
    report_window = Window.partitionBy(report).orderBy(
        *descending_order(sort_value, "label")
    )
    return partials.withColumn("measure", measure).select(
        report, row_number().over(report_window).alias("position"), "label", "measure"
    )


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of volume, open requests and mean days to close over ward, type and status.

    The `by_` flags distinguish a rolled-up dimension from a null value. Requests are pre-aggregated
    so that only the aggregated rows are expanded into the eight grouping sets.
    """
    dimensions = {"by_ward": "ward", "by_type": "sr_type", "by_status": "status"}
    pre_aggregated = silver.groupBy(*dimensions.values()).agg(
        count("*").alias("requests"),
        count("closed_date").alias("closed"),
        F.sum(days_to_close()).alias("days"),
    )
    cube = pre_aggregated.cube(*dimensions.values()).agg(
        *((grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        F.sum("requests").alias("request_count"),
        expr("sum(requests - closed)").alias("still_open"),
        rounded_ratio(F.sum("days"), F.sum("closed")).alias("avg_days_to_close"),
    )
    return cube.select(
        *dimensions,
        *dimensions.values(),
        "request_count",
        "still_open",
        "avg_days_to_close",
    )


def _aggregate(silver: DataFrame, name: str) -> DataFrame:
    return AGGREGATES[name].layout(compute_partial_aggregates(silver, [name]))
