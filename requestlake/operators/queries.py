"""Queries that apply the generic operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from requestlake import dataset
from requestlake.operators import cleaning, filters, merge, quality, ranking, versions
from requestlake.schema import KEY, RECORD_FIELDS
from requestlake.snapshot import AS_OF, LAST_LOADED, MISSED_DAYS, YESTERDAY

_BATCH_KEYS = ["extract_date"]


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records in the backfill window."""
    return filters.filter_trailing_window(dataset.portal(spark, data_dir), AS_OF)


def changed_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records for yesterday's incremental extract."""
    return filters.filter_changed_on(dataset.portal(spark, data_dir), YESTERDAY)


def created_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests created on the last loaded day."""
    return filters.filter_created_on(dataset.silver(spark, data_dir), LAST_LOADED)


def updated_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests last modified, but not created, on the last loaded day."""
    return filters.filter_updated_on(dataset.silver(spark, data_dir), LAST_LOADED)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a non-null request number and creation timestamp."""
    return filters.filter_non_null(
        dataset.bronze(spark, data_dir), [KEY, "created_date"]
    )


def exclude_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with a known ward."""
    return filters.exclude_sentinel(dataset.silver(spark, data_dir), "ward")


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw records to the silver schema without dropping rows."""
    return cleaning.conform(dataset.bronze(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to the latest raw record per request, with its delivery count."""
    records = dataset.archive(spark, data_dir).select(*RECORD_FIELDS)
    return versions.latest_per_key(records, deliveries=count("*"))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after a full resync that upserts the latest source record for every request."""
    source = versions.get_latest_records(dataset.portal(spark, data_dir))
    return merge.upsert(dataset.bronze(spark, data_dir), source)


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the latest version of each request changed on a missed day."""
    batch = filters.filter_by_period(dataset.portal(spark, data_dir), MISSED_DAYS)
    return merge.upsert_latest(dataset.bronze(spark, data_dir), batch)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze."""
    return quality.row_count(dataset.bronze(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows and distinct request numbers in bronze."""
    return quality.key_uniqueness(dataset.bronze(spark, data_dir))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys, null creation timestamps and duplicate keys per archived batch."""
    return quality.batch_profile(dataset.archive(spark, data_dir), per=_BATCH_KEYS)


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-merge data quality warnings for each archived batch."""
    return quality.quality_findings(batch_profile(spark, data_dir), per=_BATCH_KEYS)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and maximum length of each bronze column."""
    return quality.column_completeness(dataset.bronze(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's request count and percentage of the total."""
    return ranking.share_of_total(
        _count_by_department(spark, data_dir), "request_count"
    )


def rank_with_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five departments by request count, each as a percentage of the maximum."""
    counts = _count_by_department(spark, data_dir)
    return ranking.rank_with_scale(counts, "request_count", "owner_department", k=5)


def ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count per department in descending order."""
    return ranking.sort_with_position(
        _count_by_department(spark, data_dir), "request_count", "owner_department"
    )


def _count_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = dataset.silver(spark, data_dir, through="created_date")
    return ranking.count_by(silver, "owner_department")
