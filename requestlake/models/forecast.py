"""Forecast daily request volume per department."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    zeroifnull,
)

from requestlake.functions.dates import days_between
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by
from requestlake.storage.scratch import materialize

# Half-lives, in days, of the exponential decay weights applied to the full history.
_LEVEL_HALF_LIFE = 10
_SEASONALITY_HALF_LIFE = 84

# Surge detection compares each day with the same weekday over this many weeks before and after.
_SURGE_WEEKS = 8

# Requests on a weekday above which a department's own seasonality outweighs the citywide prior.
_DEPARTMENT_SEASONALITY_REQUESTS = 500


def forecast_daily_volume(
    silver: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast new requests per department for `horizon_days` from `start`, alongside actuals.

    The forecast is the department's recent level times its weekday seasonal factor. Both are
    estimated from all requests before `start`, weighted by recency. One-off surges, such as those
    caused by storms, are capped first.
    """
    daily_counts = materialize(_daily_counts(silver, start, horizon_days))
    history = _cap_surges(daily_counts.filter("day < 0"))
    seasonality = _weekly_seasonality(history)
    weight = _recency_weight(_LEVEL_HALF_LIFE)
    levels = (
        history.join(seasonality, ["owner_department", "weekday"])
        .groupBy("owner_department")
        .agg((F.sum(weight * col("n")) / F.sum(weight * col("factor"))).alias("level"))
    )
    future = daily_counts.filter("day >= 0").join(levels, "owner_department")
    return future.join(seasonality, ["owner_department", "weekday"], "left").select(
        "owner_department",
        date_add(lit(start), "day").alias("request_date"),
        expr("round(level * coalesce(factor, 1), 3) AS forecast_requests"),
        col("n").alias("actual_requests"),
    )


def _daily_counts(silver: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Count each department's requests by `day` offset from `start`, zero-filled from its first day."""
    day_offset = days_between("created_date", lit(start)).alias("day")
    assigned_requests = filter_non_null(silver, ["owner_department"])
    counts = materialize(
        count_by(assigned_requests, "owner_department", day_offset, name="n")
    )
    first_days = (
        counts.filter("day < 0")
        .groupBy("owner_department")
        .agg(F.min("day").alias("first_day"))
    )
    date_spine = first_days.selectExpr(
        "owner_department",
        f"explode(sequence(first_day, {horizon_days - 1})) AS day",
    )
    return date_spine.join(counts, ["owner_department", "day"], "left").withColumns(
        {"n": zeroifnull("n"), "weekday": pmod("day", lit(7))}
    )


def _recency_weight(half_life_days: int) -> Column:
    return F.pow(0.5, -col("day") / half_life_days)


def _cap_surges(history: DataFrame) -> DataFrame:
    """Cap each count at 1.25 times its rolling median plus three Poisson standard deviations."""
    window = Window.partitionBy("owner_department", "weekday").orderBy("day")
    median = percentile("n", 0.5).over(window.rowsBetween(-_SURGE_WEEKS, _SURGE_WEEKS))
    return history.withColumn("n", least("n", median * 1.25 + 3 * sqrt(median + 1)))


def _weekly_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each department's weekday `factor`, shrunk towards the citywide one at low volume."""
    weight = _recency_weight(_SEASONALITY_HALF_LIFE)
    weekday_stats = history.groupBy("owner_department", "weekday").agg(
        F.sum(weight * col("n")).alias("seen"), F.sum(weight).alias("days")
    )
    department_window = Window.partitionBy("owner_department")
    weekday_window = Window.partitionBy("weekday")
    daily_mean = F.sum("seen").over(department_window) / F.sum("days").over(
        department_window
    )
    weekday_stats = weekday_stats.withColumn("even", col("days") * daily_mean)
    citywide = (F.sum("seen").over(weekday_window) + 1) / (
        F.sum("even").over(weekday_window) + 1
    )
    prior_weight = _DEPARTMENT_SEASONALITY_REQUESTS
    factor = (col("seen") + citywide * prior_weight) / (col("even") + prior_weight)
    return weekday_stats.select("owner_department", "weekday", factor.alias("factor"))
