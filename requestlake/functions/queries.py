"""Queries that apply the column functions to a data directory so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from requestlake import dataset
from requestlake.functions import dates, parsing, ratios, text
from requestlake.schema import AREA_FIELDS, COORDINATE_FIELDS, KEY, TIME_FIELDS


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamps of each raw record, returning null for invalid values."""
    timestamps = (parsing.parse_timestamp(name).alias(name) for name in TIME_FIELDS)
    return dataset.bronze(spark, data_dir).select(KEY, *timestamps)


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of each raw record, returning null for invalid values."""
    coordinates = (parsing.parse_double(name).alias(name) for name in COORDINATE_FIELDS)
    return dataset.bronze(spark, data_dir).select(KEY, *coordinates)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area codes of each raw record, filling nulls with `Unknown`."""
    area_codes = (parsing.fill_unknown(name).alias(name) for name in AREA_FIELDS)
    return dataset.bronze(spark, data_dir).select(KEY, *area_codes)


def any_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records with a missing or unparseable coordinate."""
    is_missing = parsing.any_missing(*COORDINATE_FIELDS).alias("is_missing_location")
    return parse_double(spark, data_dir).select(KEY, is_missing)


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar days from creation to closure for each raw record."""
    days = dates.days_between("closed_date", "created_date").alias("days_to_close")
    return parse_timestamp(spark, data_dir).select(KEY, days)


def day_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation date of each raw record."""
    request_date = dates.day_of("created_date").alias("request_date")
    return parse_timestamp(spark, data_dir).select(KEY, request_date)


def previous_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the day each landing file covers, assuming it arrived on time."""
    bounds = dates.previous_day_bounds("landed_at")
    return dataset.landing_files(spark, data_dir).select(
        "file_path", bounds["start"].alias("day_start"), bounds["end"].alias("day_end")
    )


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of requests that staff flagged as duplicates, by request type."""
    dup_pct = ratios.rounded_ratio(count_if("duplicate"), count("*"), factor=100)
    return (
        dataset.silver(spark, data_dir)
        .groupBy("sr_type")
        .agg(dup_pct.alias("pct_duplicate"))
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new requests by ward and day, formatted as report labels."""
    silver_df = dataset.silver(spark, data_dir, through="ward")
    counts_df = silver_df.groupBy(
        "ward", dates.day_of("created_date").alias("day")
    ).count()
    return counts_df.select(
        text.display_labels("count", "ward", "day").alias("text")
    ).select("text.*")
