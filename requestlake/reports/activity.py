"""Daily activity reports on new and updated requests.

Window functions run over daily or hourly counts, so partition sizes are bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hour,
    lit,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from requestlake.functions.dates import Period, day_of
from requestlake.functions.text import ward_label, format_thousands
from requestlake.operators.filters import (
    filter_changed_on,
    filter_created_on,
    exclude_sentinel,
    filter_updated_on,
)
from requestlake.operators.ranking import count_by, rank_with_scale, share_of_total
from requestlake.schema import UNKNOWN
from requestlake.session import create_literal_df

DEFAULT_TOP_K = 5

# Labels for the digest sections that contain a single count.
_HEADLINE_LABELS = {"new": "New Requests", "updated": "Updated Requests"}


def created_count(silver: DataFrame, day: date) -> DataFrame:
    """Count the requests created on `day`."""
    return count_by(filter_created_on(silver, day), name="created_count")


def modified_count(silver: DataFrame, day: date) -> DataFrame:
    """Count requests last modified, but not created, on `day`. Later updates reduce this count."""
    return count_by(filter_updated_on(silver, day), name="modified_count")


def top_types(silver: DataFrame, day: date, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` types by number of requests created on `day`."""
    return daily_top_types(filter_created_on(silver, day), k).select(
        "rank", "sr_type", "type_count"
    )


def top_wards(silver: DataFrame, day: date, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` known wards by number of requests created on `day`."""
    return daily_top_wards(filter_created_on(silver, day), k).select(
        "rank", "ward", "ward_count"
    )


def daily_digest(silver: DataFrame, day: date, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build the `new`, `updated`, `top_types` and `top_wards` sections for `day` in a single scan.

    The first two always have a row, so a day with no activity still produces a report.
    """
    requests = filter_changed_on(silver, day).withColumns(
        {
            "is_new": Period.of_days(day).holds(col("created_date")),
            "ward_label": ward_label("ward"),
        }
    )
    entries = requests.selectExpr(f"""stack(4,
            'new', '{_HEADLINE_LABELS["new"]}', is_new,
            'updated', '{_HEADLINE_LABELS["updated"]}', NOT is_new,
            'top_types', sr_type, is_new,
            'top_wards', ward_label, is_new AND ward != '{UNKNOWN}'
        ) AS (section, label, counts)""")
    placeholders = create_literal_df(
        silver.sparkSession,
        [(section, label, False) for section, label in _HEADLINE_LABELS.items()],
        "section string, label string, counts boolean",
    )
    totals = (
        entries.filter("counts")
        .union(placeholders)
        .groupBy("section", "label")
        .agg(count_if("counts").alias("value"))
    )
    is_ranked_section = ~col("section").isin(*_HEADLINE_LABELS)
    return rank_with_scale(totals, "value", "label", k, within=["section"]).select(
        lit(day).alias("report_date"),
        "section",
        when(is_ranked_section, col("rank")).alias("rank"),
        "label",
        "value",
        format_thousands("value").alias("value_text"),
        when(is_ranked_section, col("pct_of_max")).alias("pct_of_max"),
    )


def daily_activity_counts(silver: DataFrame) -> DataFrame:
    """Compute the digest's new and updated request counts for all days at once."""
    activity_dates = silver.withColumns(
        {"created": day_of("created_date"), "modified": day_of("last_modified_date")}
    ).selectExpr(
        "posexplode(array(created, nullif(modified, created))) AS (slot, activity_date)"
    )
    return (
        activity_dates.filter("activity_date IS NOT NULL")
        .groupBy("activity_date")
        .agg(
            expr("count_if(slot = 0) AS created_count"),
            expr("count_if(slot = 1) AS modified_count"),
        )
    )


def daily_top_types(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` types by number of new requests for each day."""
    counts = _count_per_day(silver, "sr_type", "type_count")
    ranked = rank_with_scale(
        counts, "type_count", "sr_type", k, within=["request_date"]
    )
    return ranked.select("request_date", "rank", "sr_type", "type_count", "pct_of_max")


def daily_top_wards(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` known wards by number of new requests for each day."""
    counts = _count_per_day(exclude_sentinel(silver, "ward"), "ward", "ward_count")
    ranked = rank_with_scale(counts, "ward_count", "ward", k, within=["request_date"])
    return ranked.withColumn("label", ward_label("ward")).select(
        "request_date", "rank", "ward", "label", "ward_count", "pct_of_max"
    )


def intake_by_hour(silver: DataFrame) -> DataFrame:
    """Count each channel's requests by weekday (1 is Monday) and hour, for staff planning."""
    counts = count_by(
        silver,
        "origin",
        (weekday("created_date") + 1).alias("weekday"),
        hour("created_date").alias("hour_of_day"),
    )
    return share_of_total(counts, "request_count", "pct_of_origin", within=["origin"])


def volume_spikes(
    silver: DataFrame, baseline_days: int = 28, factor: int = 3, min_requests: int = 3
) -> DataFrame:
    """Find days when a type had at least `factor` times its daily mean over the prior `baseline_days`.

    Days without requests count as zero. `times_usual` is null if the baseline has no requests.
    """
    baseline_window = (
        Window.partitionBy("sr_type")
        .orderBy(unix_date("request_date"))
        .rangeBetween(-baseline_days, -1)
    )
    counts = _count_per_day(silver, "sr_type", "request_count").withColumn(
        "prior_count", zeroifnull(F.sum("request_count").over(baseline_window))
    )
    count = col("request_count")
    prior_count = col("prior_count")
    spikes = counts.filter(
        (count >= min_requests) & (count * baseline_days >= prior_count * factor)
    )
    baseline_ratio = try_divide(count * baseline_days, prior_count).alias("times_usual")
    return spikes.select("sr_type", "request_date", count, prior_count, baseline_ratio)


def _count_per_day(silver: DataFrame, column: str, name: str) -> DataFrame:
    return count_by(
        silver, day_of("created_date").alias("request_date"), column, name=name
    )
