import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from requestlake.plans.extract import land_json
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.schema import ARCHIVE_SCHEMA
from requestlake.sources.landing import DAILY
from requestlake.storage.tables import Layer
from requestlake.streaming import live_tables, queries, replay
from requestlake.streaming.ingest import ingest_new_files, ingested_records
from requestlake.streaming.replay import read_inbox_stream
from tests.support import (
    write_landing_file,
    frame,
    local,
    record,
    rows,
    list_moved_files,
    values,
    list_pending_files,
)

DAY = date(2025, 4, 30)


class StreamingJobHarness:
    """Writes records to a streaming job's input folder and restarts the job after each write."""

    def __init__(self, lake, job, table):
        self.inbox = lake.root / "inbox"
        self.layer = lake.stream("test")
        self.job, self.table = job, table

    def send(self, *records, on=DAY):
        dated_records = [row | {"extract_date": on} for row in records]
        frame(self.layer.spark, dated_records, ARCHIVE_SCHEMA).write.mode(
            "append"
        ).parquet(self.inbox.path)
        return self.restart()

    def restart(self):
        self.job(read_inbox_stream(self.inbox), self.layer).awaitTermination()
        return self.layer.read_table(self.table)


@pytest.fixture(params=["before publishing", "after publishing"])
def crash_once(request, monkeypatch):
    """Return a function that makes the next micro-batch fail just before or after publishing."""
    original_publish = Layer.publish

    def publish_with_crash(layer, tables, **metadata):
        if "batch_id" not in metadata or request.param == "after publishing":
            original_publish(layer, tables, **metadata)
        if "batch_id" in metadata:
            monkeypatch.setattr(Layer, "publish", original_publish)
            raise RuntimeError("crash")

    return lambda: monkeypatch.setattr(Layer, "publish", publish_with_crash)


def test_silver_ignores_stale_versions_even_for_removed_requests(lake):
    harness = StreamingJobHarness(lake, live_tables.keep_silver, REQUESTS)
    assert values(harness.restart()) == []
    assert values(harness.send(record("A", "2", status="new"), record("B", "1"))) == [
        "A",
        "B",
    ]
    assert values(harness.send(record("B", "3", created_date=None), record(None))) == [
        "A"
    ]
    silver_df = harness.send(record("A", "1", status="stale"), record("B", "2"))
    assert rows(silver_df, "sr_number", "status") == [("A", "new")]


def test_ward_status_counts_reflect_updates_and_recover_from_crash(lake, crash_once):
    harness = StreamingJobHarness(
        lake, live_tables.keep_ward_status_counts, live_tables.WARD_STATUS_COUNTS
    )
    assert rows(harness.send(record("A", "1", ward="1", status="Open"))) == [
        ("1", "Open", 1, 1)
    ]
    crash_once()
    with pytest.raises(StreamingQueryException):
        harness.send(record("A", "3", closed_date="2025-05-01"), record("B"))
    assert rows(harness.send(record("A", "2", ward="2"))) == [("Unknown", None, 2, 1)]


def test_request_becomes_overdue_without_updates_and_is_removed_when_closed(lake):
    harness = StreamingJobHarness(
        lake, live_tables.keep_overdue_requests, live_tables.OVERDUE_REQUESTS
    )
    assert (
        values(harness.send(record("A", "1"), record("B", "1"), on=date(2025, 5, 30)))
        == []
    )
    assert values(harness.send(record(None), on=date(2025, 5, 31))) == ["A", "B"]
    harness.send(record("A", "2", closed_date="2025-05-02"), on=date(2025, 5, 2))
    overdue_df = live_tables.overdue_requests(harness.layer)
    assert rows(overdue_df, "sr_number", "days_open") == [("B", 31)]


def test_hourly_counts_include_late_data_and_recover_from_crash(lake, crash_once):
    harness = StreamingJobHarness(
        lake, live_tables.keep_hourly_changes, live_tables.HOURLY_CHANGES
    )
    crash_once()
    with pytest.raises(StreamingQueryException):
        harness.send(
            record("A", "2020-01-01T05:10:00"), record("A", "2025-04-30T09:00:00")
        )
    counts = rows(
        harness.send(record(None, "2020-01-01T05:59:59")), "hour_start", "changes"
    )
    assert [(hour.hour, changes) for hour, changes in counts] == [(5, 2), (9, 1)]


def test_version_log_deduplicates_and_recovers_from_crash(lake, crash_once):
    harness = StreamingJobHarness(
        lake, live_tables.keep_version_log, live_tables.VERSION_LOG
    )
    near_duplicates = [
        record("A", None),
        record("A", None, city=""),
        record("A", None, state=""),
    ]
    assert harness.send(*near_duplicates, *near_duplicates, record("A")).count() == 4
    crash_once()
    with pytest.raises(StreamingQueryException):
        harness.send(*near_duplicates, record("A"), record(None), on=date(2030, 1, 1))
    assert values(harness.restart()) == [None, "A", "A", "A", "A"]


@pytest.mark.parametrize(
    ("job", "table", "field"),
    [
        (live_tables.keep_silver, REQUESTS, "closed_date"),
        (
            live_tables.keep_overdue_requests,
            live_tables.OVERDUE_REQUESTS,
            "created_date",
        ),
        (live_tables.keep_version_log, live_tables.VERSION_LOG, "last_modified_date"),
    ],
)
def test_single_key_batch_reads_and_writes_one_partition(lake, job, table, field):
    harness = StreamingJobHarness(lake, job, table)
    records = [
        record(f"R{month}") | {field: f"2024-0{month}-15"} for month in (1, 2, 3)
    ]
    harness.send(*records)
    (target_partition, _), *other_partitions = sorted(
        harness.layer.table(table).partitions.items()
    )
    for _, (path,) in other_partitions:
        # Deliberately corrupt these files so that any job that reads them fails.
        for file in Path(path.removeprefix("file:")).glob("*.parquet"):
            file.write_text("unreadable")

    harness.send(records[0] | {"sr_type": "changed"})
    affected, unaffected = harness.layer.table(table).split([target_partition])
    assert unaffected.partitions == dict(other_partitions)
    assert "changed" in values(affected.read(), "sr_type")


def test_backlog_is_processed_in_size_limited_micro_batches(spark, lake):
    layer = lake.stream("test")
    inbox = lake.root / "inbox"
    frame(spark, map(record, "AB"), ARCHIVE_SCHEMA).write.parquet(inbox.path)
    live_tables.keep_version_log(
        read_inbox_stream(inbox, batch_bytes=1), layer
    ).awaitTermination()
    assert layer.current().notes["batch_id"] >= 1
    assert values(layer.read_table(live_tables.VERSION_LOG)) == ["A", "B"]


def test_stream_runs_with_processing_time_trigger_and_preserves_session_config(
    spark, lake
):
    original_conf = spark.conf.getAll
    layer = lake.stream("test")
    inbox = lake.root / "inbox"
    query = live_tables.keep_silver(
        read_inbox_stream(inbox), layer, every="100 milliseconds"
    )
    try:
        for key in "AB":
            frame(spark, [record(key)], ARCHIVE_SCHEMA).write.mode("append").parquet(
                inbox.path
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(layer.read_table(REQUESTS)) == ["A", "B"]
    assert spark.conf.getAll == original_conf


def test_each_daily_file_is_ingested_once_regardless_of_age(spark, lake):
    write_landing_file(lake, "requests_daily_1.json", [record("A"), record("A")])
    write_landing_file(lake, "requests_backfill_1.json", [record("backfill")])
    write_landing_file(lake, "processed/requests_daily_0.json", [record("archived")])
    ingest_new_files(lake).awaitTermination()
    assert list_moved_files(lake, "archive") == ["requests_daily_1.json"]

    # Simulate a truncated file and a file with a decades-old modification time.
    write_landing_file(lake, "requests_daily_2.json", '[{"sr_number": "B"}, {')
    write_landing_file(lake, "requests_daily_3.json", [record("C")])
    os.utime(local(lake.landing.folder) / "requests_daily_3.json", (1e9, 1e9))
    land_json(lake, frame(spark, [record("D")]), DAILY, DAY)
    for _ in range(2):
        ingest_new_files(lake).awaitTermination()

    assert values(ingested_records(lake)) == ["A", "A", "C", "D"]
    assert list_moved_files(lake, "quarantine") == ["requests_daily_2.json"]
    assert list_pending_files(lake) == ["processed", "requests_backfill_1.json"]


def test_ingestion_archives_only_committed_files_and_recovers_from_crash(
    lake, crash_once
):
    write_landing_file(lake, "requests_daily_1.json", [record(None)])
    crash_once()
    with pytest.raises(StreamingQueryException):
        ingest_new_files(lake).awaitTermination()
    assert list_pending_files(lake) == ["requests_daily_1.json"]
    ingest_new_files(lake).awaitTermination()
    assert (values(ingested_records(lake)), list_pending_files(lake)) == ([None], [])


def test_replay_partition_count_scales_with_archive_size(spark):
    partition_counts = [
        replay.estimate_replay_partitions(spark.range(count))
        for count in (0, 10**10, 10**11)
    ]
    assert partition_counts[0] == spark.sparkContext.defaultParallelism
    assert partition_counts[0] < partition_counts[1] < partition_counts[2] / 9


def test_version_log_uses_more_partitions_than_cores_for_large_archive(
    spark, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    session = spark.newSession()
    session.conf.unset(conf_key)
    null_columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in ARCHIVE_SCHEMA
    ]
    large_df = session.range(10**8).selectExpr(*null_columns)

    def capture_shuffle_partitions(archive, inbox, job, layer):
        partition_counts.append(int(session.conf.get(conf_key)))
        layer.create_empty_like(live_tables.VERSION_LOG, archive)

    monkeypatch.setattr(queries.dataset, "archive", lambda *_: large_df)
    monkeypatch.setattr(queries, "replay", capture_shuffle_partitions)
    queries.stream_distinct_versions(session, "unread")
    assert partition_counts[0] > max(200, spark.sparkContext.defaultParallelism)
    assert session.conf.get(conf_key, None) is None


def test_version_log_partitions_batch_by_size_despite_low_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    monkeypatch.setattr("requestlake.operators.sizes.TASK_BYTES", 16 * 2**10)
    original_conf = session.conf.getAll
    max_partition_rows = []
    original_materialized = live_tables.materialized
    original_stage = Layer.stage

    def capture_max_rows(df):
        max_partition_rows.append(
            max(values(df.groupBy(spark_partition_id()).count(), "count"))
        )
        return df

    def spy_stage(layer, name, df, *args, **options):
        return original_stage(layer, name, capture_max_rows(df), *args, **options)

    monkeypatch.setattr(
        live_tables,
        "materialized",
        lambda df, target_session: original_materialized(
            capture_max_rows(df), target_session
        ),
    )
    monkeypatch.setattr(Layer, "stage", spy_stage)
    harness = StreamingJobHarness(
        Lake(session, str(tmp_path)),
        live_tables.keep_version_log,
        live_tables.VERSION_LOG,
    )
    for count in (4_000, 40_000):
        assert harness.send(*(record(f"R{i}") for i in range(count))).count() == count
    assert len(max_partition_rows) == 4 and max(max_partition_rows) < 2_000
    assert session.conf.getAll == original_conf


def test_version_log_handles_stream_without_size_estimate(spark, lake):
    layer = lake.stream("test")
    inbox = lake.root / "inbox"
    frame(spark, map(record, "ABA"), ARCHIVE_SCHEMA).write.parquet(inbox.path)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize("AB", 1), "string"
    )
    stream_df = read_inbox_stream(inbox).join(
        unknown_size_df.toDF("sr_number"), "sr_number"
    )
    live_tables.keep_version_log(stream_df, layer).awaitTermination()
    assert values(layer.read_table(live_tables.VERSION_LOG)) == ["A", "B"]
