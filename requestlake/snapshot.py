"""Metadata for the snapshot in a data directory, and helpers to set up a lake from it."""

from datetime import datetime

from pyspark.sql import SparkSession

from requestlake import dataset
from requestlake.functions.dates import Period, previous_day
from requestlake.functions.geo import BoundingBox
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.sources.paged import TableSource
from requestlake.storage.scratch import create_scratch_folder

# The snapshot timestamp, and the date that a daily run at that time would process.
AS_OF = datetime(2025, 5, 21, 8)
YESTERDAY = previous_day(AS_OF)

# The snapshot's last bronze load, the date it processed, and the days missed since.
LAST_RUN = datetime(2025, 5, 1, 8)
LAST_LOADED = previous_day(LAST_RUN)
MISSED_DAYS = Period.of_days(LAST_RUN.date(), YESTERDAY)

# The city's bounding box.
CITY = BoundingBox(latitudes=(38.0, 39.0), longitudes=(-42.0, -41.0))


def source(spark: SparkSession, data_dir: str) -> TableSource:
    """Return the snapshot's portal table as a paginated source."""
    return TableSource(dataset.portal(spark, data_dir))


def empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, create_scratch_folder(spark, "lake").path)


def lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with the snapshot's bronze table."""
    lake = empty_lake(spark)
    lake.bronze.publish({REQUESTS: dataset.bronze_table(spark, data_dir)})
    return lake


def lake_with_landing(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with the snapshot's bronze table and landing files."""
    lake = lake_with_bronze(spark, data_dir)
    lake.landing.restore(dataset.landing_files(spark, data_dir))
    return lake
