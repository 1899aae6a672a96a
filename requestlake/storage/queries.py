"""Queries that run the table operations on a data folder's tables in a scratch lake."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from requestlake import dataset
from requestlake.operators.filters import filter_non_null
from requestlake.operators.merge import upsert_latest
from requestlake.plans import silver
from requestlake.plans.lake import REQUESTS
from requestlake.schema import KEY
from requestlake.snapshot import empty_lake, lake_with_bronze
from requestlake.storage.layouts import BRONZE_LAYOUT


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published bronze table."""
    return lake_with_bronze(spark, data_dir).bronze.read_table(REQUESTS)


def create_empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a table with the source schema, then show that recreating it is a no-op."""
    layer = empty_lake(spark).bronze
    source_df = dataset.portal(spark, data_dir)
    layer.create_empty_like(REQUESTS, source_df)
    layer.replace_table(REQUESTS, upsert_latest(layer.read_table(REQUESTS), source_df))
    layer.create_empty_like(REQUESTS, source_df)
    return layer.read_table(REQUESTS)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze with a query on itself that drops the accumulated null-key rows."""
    layer = lake_with_bronze(spark, data_dir).bronze
    valid_df = filter_non_null(layer.read_table(REQUESTS), [KEY])
    return layer.replace_table(REQUESTS, valid_df, BRONZE_LAYOUT)


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and missing values per channel in staged, unpublished silver using SQL."""
    view_name = f"next_silver_{uuid4().hex}"
    silver.staging_view(
        empty_lake(spark).silver, dataset.silver(spark, data_dir), view_name
    )
    return spark.sql(f"""
        SELECT origin, count(*) AS requests, count_if(is_missing_location) AS without_location,
               count_if(ward = 'Unknown') AS without_ward
        FROM {view_name}
        GROUP BY origin
        """)
