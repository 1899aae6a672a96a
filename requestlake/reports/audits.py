"""Pipeline audits for late-arriving, missing, lost and inconsistent records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from requestlake.functions.dates import days_between
from requestlake.functions.parsing import parse_timestamp
from requestlake.functions.ratios import percentage
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by
from requestlake.operators.skew import split_skewed_keys
from requestlake.operators.versions import is_older, latest_per_key, get_latest_records
from requestlake.schema import (
    FINISHED_STATUSES,
    KEY,
    OPEN_STATUS,
    RECORD_FIELDS,
    TIME_FIELDS,
    VERSION,
)


def delivery_lag(archive: DataFrame) -> DataFrame:
    """Compute the distribution of the lag, in days, between record modification and extraction.

    `cumulative_pct` shows the lookback window an extract needs to capture a given share of changes.
    """
    lag = days_between("extract_date", parse_timestamp(VERSION)).alias("lag_days")
    lag_counts = count_by(archive, lag, name="records")
    # An unpartitioned window is safe here because there is only one row per lag value.
    global_window = Window.partitionBy()
    known_lag_count = expr("sum(if(lag_days IS NULL, NULL, records))")
    return lag_counts.withColumns(
        {
            "pct_of_total": percentage(
                col("records"), F.sum("records").over(global_window)
            ),
            "cumulative_pct": percentage(
                known_lag_count.over(
                    global_window.orderBy(asc_nulls_first("lag_days"))
                ),
                known_lag_count.over(global_window),
            ),
        }
    )


def empty_batch_gate(archive: DataFrame) -> DataFrame:
    """Report whether each calendar day in the archive's date range had a non-empty batch."""
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("good_date")
    non_empty_days = count_by(
        archive, col("extract_date").alias("good_date"), name="n"
    ).withColumns(
        {
            "previous": F.lag("good_date").over(date_window),
            "until": coalesce(
                date_sub(lead("good_date").over(date_window), 1), "good_date"
            ),
        }
    )
    date_spine = non_empty_days.withColumn(
        "extract_date", explode(sequence("good_date", "until"))
    )
    return date_spine.selectExpr(
        "extract_date",
        "if(extract_date = good_date, n, 0) AS total_records",
        "extract_date = good_date AS passed",
        "if(extract_date = good_date, previous, good_date) AS last_good_date",
    )


def merge_outcomes_by_day(archive: DataFrame) -> DataFrame:
    """Count each daily merge's records by outcome: discarded as duplicates within the batch,
    inserted, updated, unchanged, or regressed (an older version overwrote a newer one).
    """
    outcome = (
        when(isnull(KEY) | isnull("previous"), "inserted")
        .when(equal_null("record", "previous"), "unchanged")
        .when(is_older(f"record.{VERSION}", f"previous.{VERSION}"), "regressed")
        .otherwise("updated")
    )
    return (
        _merged_records(archive)
        .withColumn("outcome", outcome)
        .groupBy("extract_date")
        .agg(
            expr("sum(delivered) AS total_records"),
            expr("sum(delivered - 1) AS discarded"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in ("inserted", "updated", "unchanged", "regressed")
            ),
        )
    )


def overwritten_fields(archive: DataFrame) -> DataFrame:
    """Count how often the daily merges `filled`, `changed` or `erased` each request field.

    A merge overwrites whole rows, so a field that the feed stops sending is silently set to null.
    """
    diff_exprs = []
    for name in RECORD_FIELDS[1:]:
        old, new = f"previous.{name}", f"record.{name}"
        diff_struct = f"struct('{name}' AS field, {old} IS NULL AS filled, {new} IS NULL AS erased)"
        diff_exprs.append(f"if({old} <=> {new}, NULL, {diff_struct})")
    updates = filter_non_null(
        _merged_records(filter_non_null(archive, [KEY])), ["previous"]
    )
    field_changes = updates.selectExpr(f"inline(array({', '.join(diff_exprs)}))")
    return (
        filter_non_null(field_changes, ["field"])
        .groupBy("field")
        .agg(
            expr("count_if(filled) AS filled"),
            expr("count_if(NOT filled AND NOT erased) AS changed"),
            expr("count_if(erased) AS erased"),
        )
    )


def source_reconciliation(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the requests that differ between bronze and the source.

    `difference` is `missing` from bronze, `withdrawn` from the source, `behind` or `ahead` if
    bronze's version is older or newer, or `conflict` if the records differ at the same version.
    """

    def prepare_join_side(records: DataFrame, name: str) -> DataFrame:
        return get_latest_records(records).select(
            KEY,
            struct(*RECORD_FIELDS).alias(name),
            col(VERSION).alias(f"{name}_modified"),
        )

    joined = prepare_join_side(source, "source").join(
        prepare_join_side(bronze, "bronze"), KEY, "full"
    )
    difference = (
        when(isnull("bronze"), "missing")
        .when(isnull("source"), "withdrawn")
        .when(is_older("bronze_modified", "source_modified"), "behind")
        .when(is_older("source_modified", "bronze_modified"), "ahead")
        .otherwise("conflict")
    )
    return joined.filter("source IS DISTINCT FROM bronze").select(
        KEY, difference.alias("difference"), "source_modified", "bronze_modified"
    )


def unmerged_batch_audit(archive: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the keys in each batch that are missing or stale in bronze.

    Late-arriving records cause a few on any day. A spike indicates an archived but unmerged batch.
    """
    batch_versions = archive.groupBy(KEY, "extract_date").agg(
        F.max(VERSION).alias("delivered")
    )
    bronze_versions = bronze.groupBy(KEY).agg(
        F.max(VERSION).alias("held"), lit(True).alias("in_bronze")
    )
    daily_counts = (
        batch_versions.join(bronze_versions, KEY, "left")
        .groupBy("extract_date")
        .agg(
            count(KEY).alias("batch_keys"),
            (count(KEY) - count("in_bronze")).alias("missing_keys"),
            count_if(col("in_bronze") & is_older("held", "delivered")).alias(
                "behind_keys"
            ),
        )
    )
    unmerged_count = expr("missing_keys + behind_keys")
    return daily_counts.withColumn(
        "pct_unmerged", percentage(unmerged_count, col("batch_keys"))
    )


def lifecycle_anomalies(silver: DataFrame) -> DataFrame:
    """Check date and status consistency, returning one row per request and violated rule."""
    created, modified, closed = map(col, TIME_FIELDS)
    status = col("status")
    rules = {
        "closed_before_created": closed < created,
        "modified_before_created": modified < created,
        "finished_without_close": status.isin(*FINISHED_STATUSES) & isnull(closed),
        "open_with_close": (status == OPEN_STATUS) & isnotnull(closed),
    }
    anomalies = array(*(when(is_violated, name) for name, is_violated in rules.items()))
    exploded = silver.select(
        KEY, explode(anomalies).alias("anomaly"), status, *TIME_FIELDS
    )
    return filter_non_null(exploded, ["anomaly"])


def _merged_records(archive: DataFrame) -> DataFrame:
    """Return the `delivered` row count, merged `record` and `previous` record per key and batch.

    A single shuffle by key serves both the daily deduplication and the lag window. Skewed keys
    are first reduced to one row per day, regardless of how many duplicates were delivered.
    """
    dedup_keys = [KEY, "extract_date"]
    non_skewed, skewed = split_skewed_keys(
        archive.select(*RECORD_FIELDS, "extract_date"), [KEY]
    )
    records = non_skewed.withColumn("weight", lit(1)).unionByName(
        latest_per_key(skewed, dedup_keys, weight=count("*"))
    )
    deduplicated = latest_per_key(
        records.repartition(KEY), dedup_keys, delivered=F.sum("weight")
    )
    return deduplicated.withColumn("record", struct(*RECORD_FIELDS)).withColumn(
        "previous",
        F.lag("record").over(Window.partitionBy(KEY).orderBy("extract_date")),
    )
