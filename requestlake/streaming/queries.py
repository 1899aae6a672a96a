"""Batch entry points that run the streaming jobs on a data directory, restarting between runs.

Each function returns the job's output table after all input has been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from requestlake import dataset
from requestlake.functions.dates import epoch_micros
from requestlake.plans.lake import REQUESTS
from requestlake.schema import RECORD_FIELDS, fields_through
from requestlake.session import default_settings
from requestlake.snapshot import empty_lake
from requestlake.storage.tables import Layer
from requestlake.streaming import live_tables
from requestlake.streaming.ingest import ingest_waiting_files, ingested_records
from requestlake.streaming.replay import (
    StreamingJob,
    estimate_replay_partitions,
    replay,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files in two runs, split at the median arrival time; return the records."""
    lake = empty_lake(spark)
    files = dataset.landing_files(spark, data_dir)
    arrival_time = epoch_micros("landed_at")
    (median_time,) = files.agg(percentile_approx(arrival_time, 0.5)).first()
    for batch_filter in (arrival_time <= median_time, arrival_time > median_time):
        lake.landing.restore(files.filter(batch_filter))
        ingest_waiting_files(lake)
    return ingested_records(lake)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived extracts into the silver table and return it."""
    return _run_replay(spark, data_dir, live_tables.keep_silver).read_table(REQUESTS)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by ward and status after replaying the archived extracts."""
    layer = _run_replay(
        spark, data_dir, live_tables.keep_ward_status_counts, through="ward"
    )
    return layer.read_table(live_tables.WARD_STATUS_COUNTS)


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests open for more than 30 days as of the latest archived extract date."""
    layer = _run_replay(
        spark, data_dir, live_tables.keep_overdue_requests, through="closed_date"
    )
    return live_tables.overdue_requests(layer)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived record counts by modification hour and department."""
    layer = _run_replay(
        spark, data_dir, live_tables.keep_hourly_changes, through="closed_date"
    )
    return layer.read_table(live_tables.HOURLY_CHANGES)


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records from the archived extracts."""
    layer = _run_replay(spark, data_dir, live_tables.keep_version_log)
    return layer.read_table(live_tables.VERSION_LOG).select(*RECORD_FIELDS)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob,
    through: str = RECORD_FIELDS[-1],
) -> Layer:
    """Replay the archive, dropping record fields after `through`, and return the output layer."""
    lake = empty_lake(spark)
    layer = lake.stream("replay")
    archive = dataset.archive(spark, data_dir).select(
        *fields_through(through), "extract_date"
    )
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": estimate_replay_partitions(archive)}
    ):
        replay(archive, lake.root / "inbox", job, layer)
    return layer
