"""Queries that read and validate the landing files and logged responses in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from requestlake import dataset
from requestlake.operators import quality
from requestlake.snapshot import empty_lake
from requestlake.sources import answer_log, change_log, inspection
from requestlake.sources.landing import BACKFILL, DAILY, LandingFolder
from requestlake.storage.scratch import materialize


def read_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every paginated read that completed without gaps."""
    return answer_log.read_paged(
        dataset.answers(spark, data_dir), empty_lake(spark).rejects
    )


def page_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, failed responses and duplicate records for each paginated read."""
    return answer_log.audit_pulls(dataset.answers(spark, data_dir))


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full source snapshot, updated with the changes logged while it was being read."""
    changes = dataset.live_changes(spark, data_dir)
    return change_log.apply_change_log(dataset.live_records(spark, data_dir), changes)


def read_backfill_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the backfill files in the landing folder."""
    return _restored_folder(spark, data_dir).read_json(BACKFILL)


def read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending daily files with an inferred schema, including fields that bronze drops."""
    return _restored_folder(spark, data_dir).read_json(DAILY, schema=None)


def require_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the pending batch is not empty and return its profile."""
    profile = quality.batch_profile(read_landing(spark, data_dir))
    return quality.require_nonempty(materialize(profile))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of pending daily files, with their source file and extract date."""
    return _restored_folder(spark, data_dir).read_landing()


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a load would classify each file in the landing folder."""
    return inspection.validate_files(
        dataset.landing_files(spark, data_dir), empty_lake(spark).rejects
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in pending daily files with the bronze schema."""
    return inspection.schema_drift(dataset.landing_files(spark, data_dir))


def _restored_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    landing = empty_lake(spark).landing
    landing.restore(dataset.landing_files(spark, data_dir))
    return landing
