"""Entry points that run each batch job on a data folder in a scratch lake and return its output."""

from contextlib import suppress
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from requestlake import dataset, snapshot
from requestlake.errors import UnparseableValuesError
from requestlake.functions.dates import previous_day
from requestlake.operators.changes import describe_changes
from requestlake.operators.filters import filter_by_period, filter_trailing_window
from requestlake.plans import (
    bronze,
    daily,
    digest,
    extract,
    gold,
    silver,
    views,
    withdrawals,
)
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.schema import RECORD_FIELDS
from requestlake.snapshot import AS_OF, LAST_LOADED, LAST_RUN, MISSED_DAYS, YESTERDAY
from requestlake.sources.landing import BACKFILL
from requestlake.storage.scratch import materialize

# Additional nested fields that appear in some source files.
_NESTED_FIELDS_DDL = (
    "location struct<latitude: string, longitude: string>, tags array<string>"
)

# SQL fragments that project each gold table to `group_value`, `requests` and `measure`.
_GOLD_SUMMARIES = {
    "requests_by_ward": "ward, request_count, NULL FROM {}",
    "requests_by_type": "sr_type, request_count, NULL FROM {}",
    "response_time_by_type": "sr_type, total_requests, avg_days_to_close FROM {}",
    "resolution_rate": "status, request_count, pct_of_total FROM {}",
    "daily_volume": "string(request_date), requests_created, still_open FROM {}",
    "geo_points": "ward, count(*), NULL FROM {} GROUP BY ward",
}


def backfill_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new bronze table backfilled with the last 90 days of requests."""
    lake = snapshot.empty_lake(spark)
    bronze.backfill(lake, snapshot.source(spark, data_dir), AS_OF)
    return lake.bronze.read_table(REQUESTS)


def upsert_backfill_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing bronze table after upserting another backfill, excluding ambiguous keys."""
    lake = snapshot.lake_with_bronze(spark, data_dir)
    records = filter_trailing_window(dataset.portal(spark, data_dir), AS_OF)
    bronze.merge_backfill(lake, records, hold_back_ambiguous=True)
    return lake.bronze.read_table(REQUESTS)


def extract_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract yesterday's new and modified records to the landing folder and return them."""
    source = snapshot.source(spark, data_dir)
    return extract.extract_daily(snapshot.empty_lake(spark), source, YESTERDAY)


def land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all of bronze as a backfill extract for another deployment and read it back."""
    lake = snapshot.empty_lake(spark)
    return extract.land_json(
        lake, dataset.bronze(spark, data_dir), BACKFILL, LAST_LOADED
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after loading the pending daily files."""
    lake = snapshot.lake_with_landing(spark, data_dir)
    bronze.load_bronze(lake)
    return lake.bronze.read_table(REQUESTS)


def load_bronze_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after loading the pending files, including nested `location` and `tags`."""
    root = snapshot.lake_with_landing(spark, data_dir).root
    lake = Lake(spark, root.path, StructType.fromDDL(_NESTED_FIELDS_DDL))
    bronze.load_bronze(lake)
    return lake.bronze.read_table(REQUESTS).selectExpr(
        *RECORD_FIELDS,
        "location.latitude AS location_latitude",
        "location.longitude AS location_longitude",
        "tags",
    )


def catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after extracting and loading every day since its last load."""
    lake = snapshot.lake_with_bronze(spark, data_dir)
    bronze.catch_up(lake, snapshot.source(spark, data_dir), LAST_LOADED, AS_OF)
    return lake.bronze.read_table(REQUESTS)


def upsert_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze repaired from the archive, without reverting any request to an older version."""
    lake = snapshot.lake_with_bronze(spark, data_dir)
    bronze.repair_from_archive(lake, dataset.archive(spark, data_dir))
    return lake.bronze.read_table(REQUESTS)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze using only the archive and return it."""
    return bronze.replay_archive(
        snapshot.empty_lake(spark), dataset.archive(spark, data_dir)
    )


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the published table."""
    return _lake_with_silver(spark, data_dir).silver.read_table(REQUESTS)


def strict_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable values that cause a strict silver build to fail."""
    lake = snapshot.lake_with_bronze(spark, data_dir)
    with suppress(UnparseableValuesError):
        silver.build_silver(lake, strict=True)
    return lake.rejects.read_table(silver.UNREADABLE)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row excluded from silver, with its rejection reason."""
    return silver.quarantine_rejects(snapshot.lake_with_bronze(spark, data_dir))


def refresh_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the missed days to silver and return the resulting inserts, updates and deletes."""
    lake = _lake_with_silver(spark, data_dir)
    return describe_changes(
        silver.refresh_silver(lake, _missed_changes(spark, data_dir))
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return the row and request counts of each published table."""
    lake = _lake_with_silver(spark, data_dir)
    gold.build_gold(lake)
    return gold.gold_inventory(lake)


def refresh_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts per gold aggregate group, before and after applying the missed days."""
    lake = _lake_with_silver(spark, data_dir)
    gold.build_gold(lake)
    before = lake.gold.read_table(gold.PARTIAL_AGGREGATES).withColumn(
        "is_after", lit(False)
    )
    silver.refresh_silver(lake, _missed_changes(spark, data_dir))
    gold.refresh_gold(lake)
    after = lake.gold.read_table(gold.PARTIAL_AGGREGATES).withColumn(
        "is_after", lit(True)
    )
    return (
        before.unionByName(after)
        .groupBy("table_name", "group_value")
        .agg(
            expr("sum(if(is_after, 0, requests)) AS requests_before"),
            expr("sum(if(is_after, requests, 0)) AS requests_after"),
        )
    )


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the digest for the last daily run."""
    return digest.publish_digest(
        _lake_with_silver(spark, data_dir), previous_day(LAST_RUN)
    )


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return its report and the resulting table sizes."""
    lake = snapshot.lake_with_landing(spark, data_dir)
    daily.run_daily(lake, snapshot.source(spark, data_dir), AS_OF)
    return daily.run_summary(lake, YESTERDAY)


def run_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same result as `run_daily` by incrementally updating existing silver and gold."""
    lake = snapshot.lake_with_landing(spark, data_dir)
    silver.build_silver(lake)
    gold.build_gold(lake)
    daily.run_daily(
        lake, snapshot.source(spark, data_dir), AS_OF, daily.INCREMENTAL_STEPS
    )
    return daily.run_summary(lake, YESTERDAY)


def serve_current_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the persistent gold views that dashboards query, before and after a daily run."""
    lake = snapshot.lake_with_landing(spark, data_dir)
    database = f"dashboards_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=(lake.root / "views").path,
    )
    silver.build_silver(lake)
    gold.build_gold(lake)
    views.publish_gold_views(lake, database)

    def summarize_views(stage: str) -> DataFrame:
        statement = " UNION ALL ".join(
            f"SELECT '{stage}', '{name}', {summary.format(f'{database}.{name}')}"
            for name, summary in _GOLD_SUMMARIES.items()
        )
        columns = "stage", "table_name", "group_value", "requests", "measure"
        return spark.sql(statement).toDF(*columns)

    before = materialize(summarize_views("before"))
    daily.run_daily(
        lake, snapshot.source(spark, data_dir), AS_OF, daily.INCREMENTAL_STEPS
    )
    return before.union(summarize_views("after"))


def retire_withdrawn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table sizes before and after soft-deleting the requests withdrawn from the source."""
    lake = _lake_with_silver(spark, data_dir)
    gold.build_gold(lake)
    before = _table_sizes(lake).toDF("table_name", "rows_before", "requests_before")
    withdrawals.retire_withdrawn(lake, dataset.portal(spark, data_dir))
    return before.join(_table_sizes(lake), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "row_count AS rows_after",
        "requests_before - requests AS requests_removed",
    )


def _table_sizes(lake: Lake) -> DataFrame:
    """Return the gold inventory, extended with the bronze, silver and withdrawn tables."""
    requests = lake.silver.table(REQUESTS)
    withdrawn = lake.silver.table(silver.WITHDRAWN, if_missing=requests.schema)
    sizes = [
        gold.gold_inventory(lake),
        lake.bronze.read_table(REQUESTS).selectExpr("'bronze'", "count(*)", "0"),
        requests.read().selectExpr("'silver'", "count(*)", "count(*)"),
        withdrawn.read().selectExpr("'withdrawn'", "count(*)", "0"),
    ]
    return reduce(DataFrame.union, sizes)


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = snapshot.lake_with_bronze(spark, data_dir)
    silver.build_silver(lake)
    return lake


def _missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_period(dataset.portal(spark, data_dir), MISSED_DAYS)
