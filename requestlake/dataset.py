"""Readers for a data directory: a snapshot of one deployment, stored as seven Parquet tables.

Every function in the `queries` modules takes such a directory and treats it as read-only. Jobs
that write use a new lake under the session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators.cleaning import current_requests
from requestlake.schema import ARCHIVE_SCHEMA, RECORD_SCHEMA, fields_through
from requestlake.storage.tables import UNPARTITIONED, Table

LANDING_COLUMNS = "file_path string, landed_at timestamp_ntz, body string"
RESPONSE_COLUMNS = (
    "response_id bigint, pull_id bigint, extract_date date, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)


def portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records currently served by the source."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        f"{data_dir}/portal_requests.parquet"
    )


def bronze_table(spark: SparkSession, data_dir: str) -> Table:
    """Return a `Table` over the raw files, which a lake can publish as bronze without copying."""
    return Table(
        spark, RECORD_SCHEMA, {UNPARTITIONED: (f"{data_dir}/bronze_requests.parquet",)}
    )


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncast records, including those with duplicate or null keys."""
    return bronze_table(spark, data_dir).read()


def silver(
    spark: SparkSession, data_dir: str, through: str = "legacy_record"
) -> DataFrame:
    """Derive cleaned current requests from bronze on the fly, omitting fields after `through`."""
    return current_requests(bronze(spark, data_dir).select(*fields_through(through)))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from past daily extracts, each with its `extract_date`."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/archived_records.parquet"
    )


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone snapshot, one row per file."""
    return spark.read.schema(LANDING_COLUMNS).parquet(
        f"{data_dir}/landing_files.parquet"
    )


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paginated API's response log, one row per response."""
    return spark.read.schema(RESPONSE_COLUMNS).parquet(f"{data_dir}/api_pages.parquet")


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source rows, each with its `row_id`, as of the start of a long-running full scan."""
    schema_ddl = f"row_id bigint, {RECORD_SCHEMA.toDDL()}"
    return spark.read.schema(schema_ddl).parquet(f"{data_dir}/live_records.parquet")


def live_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source's change log of inserts, updates and deletes made during the full scan."""
    schema_ddl = (
        f"change_id bigint, row_id bigint, withdrawn boolean, {RECORD_SCHEMA.toDDL()}"
    )
    return spark.read.schema(schema_ddl).parquet(f"{data_dir}/live_changes.parquet")
