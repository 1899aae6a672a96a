"""Model queries that train on the earlier records in a data directory and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from requestlake.dataset import silver
from requestlake.models import addresses, close_time, duplicates, forecast, wards, zones
from requestlake.snapshot import CITY


def predict_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to close for each request created since March 2025."""
    requests = silver(spark, data_dir, through="ward")
    return close_time.predict_days_to_close(requests, since=date(2025, 3, 1))


def predict_duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a duplicate flag for each request created since March 2025."""
    return duplicates.predict_duplicate_flag(
        silver(spark, data_dir), since=date(2025, 3, 1)
    )


def impute_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wards, and predict known wards since April 2025 for validation."""
    return wards.impute_ward(silver(spark, data_dir), learn_before=date(2025, 4, 1))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual volume per department for two weeks from 15 April 2025."""
    requests = silver(spark, data_dir, through="created_date")
    return forecast.forecast_daily_volume(requests, start=date(2025, 4, 15))


def cluster_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the requests within the city into twelve compact service zones."""
    return zones.cluster_service_zones(silver(spark, data_dir), CITY)


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address variant to its canonical address."""
    return addresses.match_addresses(silver(spark, data_dir))
