"""Tests for the batch jobs: validation checks, stored outputs and crash recovery."""

import json
from datetime import date, datetime

import pytest

from requestlake.errors import (
    AmbiguousMatchError,
    ConcurrentModificationError,
    DuplicateKeysError,
    EmptyBatchError,
    StepFailedError,
    UnparseableValuesError,
)
from requestlake.operators.cleaning import conform, current_requests
from requestlake.operators.merge import upsert_latest
from requestlake.plans import bronze, daily, digest, gold, silver
from requestlake.plans.extract import extract_daily
from requestlake.plans.lake import REQUESTS
from requestlake.reports import gold as gold_reports
from requestlake.schema import RECORD_FIELDS
from requestlake.sources.paged import TableSource
from requestlake.storage.layouts import BRONZE_LAYOUT
from requestlake.storage.tables import Layer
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
AS_OF = datetime(2025, 5, 1, 8)


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing `except Exception` handlers."""


def crash(*args, **kwargs):
    raise SimulatedCrash


def seed_bronze(lake, records):
    return lake.bronze.replace_table(REQUESTS, frame(lake.spark, records))


def make_source(lake, records):
    return TableSource(frame(lake.spark, records))


def read_current_values(layer, column="sr_number"):
    return values(layer.read_table(REQUESTS), column)


class TestBackfill:
    def test_empty_window_creates_table_without_landing_files(self, lake):
        old_record = record("A", created_date="2020-01-01")
        assert bronze.backfill(lake, make_source(lake, [old_record]), AS_OF) == 0
        assert lake.bronze.read_table(REQUESTS).columns == list(RECORD_FIELDS)
        assert list_pending_files(lake) == []

    def test_rerun_raises_on_ambiguous_keys_or_writes_them_to_rejects(self, lake):
        source = make_source(
            lake, [record("A"), record("A"), record("B"), record(None)]
        )
        assert bronze.backfill(lake, source, AS_OF) == 4
        assert list_pending_files(lake) == []
        assert list_moved_files(lake, "backfills") == [
            "requests_backfill_2025-05-01.pages"
        ]
        release_number = lake.bronze.current().number
        with pytest.raises(AmbiguousMatchError):
            bronze.backfill(lake, source, AS_OF)
        assert lake.bronze.current().number == release_number
        assert bronze.backfill(lake, source, AS_OF, hold_back_ambiguous=True) == 5
        assert values(lake.rejects.read_table(bronze.AMBIGUOUS_RECORDS)) == ["A", "A"]


class TestLoad:
    def test_archives_valid_files_quarantines_malformed_and_warns_on_duplicates(
        self, lake, caplog
    ):
        write_landing_file(
            lake, "requests_daily_1.json", [record("A"), record("A"), record(None)]
        )
        write_landing_file(lake, "requests_daily_2.json", [])
        # Synthetic malformed input: one truncated file and one empty file.
        write_landing_file(
            lake, "requests_daily_3.json", json.dumps([record("B"), record("C")])[:-5]
        )
        write_landing_file(lake, "requests_daily_4.json", "")
        ignored_files = [
            "notes.txt",
            "requests_backfill_1.json",
            "requests_daily_5.json.tmp",
        ]
        for name in ignored_files:
            write_landing_file(lake, name, [record("D")])

        bronze.load_bronze(lake)

        assert read_current_values(lake.bronze) == [None, "A"]
        assert list_pending_files(lake) == ignored_files
        assert list_moved_files(lake, "archive") == [
            "requests_daily_1.json",
            "requests_daily_2.json",
        ]
        assert list_moved_files(lake, "quarantine") == [
            "requests_daily_3.json",
            "requests_daily_4.json",
        ]
        assert "2 duplicate sr_number(s) found in source file" in caplog.messages
        assert list(lake.bronze.current().notes["profile"].values()) == [3, 1, 0, 2]

    def test_empty_batch_fails_before_modifying_bronze(self, lake):
        write_landing_file(lake, "requests_daily_1.json", [])
        write_landing_file(lake, "requests_daily_2.json", "[")
        with pytest.raises(EmptyBatchError):
            bronze.load_bronze(lake)
        assert lake.bronze.current().number == 0
        assert list_pending_files(lake) == ["requests_daily_1.json"]

    def test_crash_before_publish_preserves_bronze_and_pending_files(
        self, lake, monkeypatch
    ):
        seed_bronze(lake, [record("old")])
        write_landing_file(lake, "requests_daily_1.json", [record(None)])
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Layer, "publish", crash)
            bronze.load_bronze(lake)
        assert (read_current_values(lake.bronze), list_pending_files(lake)) == (
            ["old"],
            ["requests_daily_1.json"],
        )
        bronze.load_bronze(lake)
        assert read_current_values(lake.bronze) == [None, "old"]

    def test_compaction_does_not_overwrite_concurrent_load(self, lake, monkeypatch):
        original_stage = Layer.stage

        def load_then_stage(*args, **kwargs):
            monkeypatch.undo()
            bronze.load_bronze(lake)
            return original_stage(*args, **kwargs)

        seed_bronze(lake, [record("old")])
        write_landing_file(lake, "requests_daily_1.json", [record("new")])
        monkeypatch.setattr(Layer, "stage", load_then_stage)
        with pytest.raises(ConcurrentModificationError):
            lake.bronze.compact(REQUESTS, BRONZE_LAYOUT)
        assert read_current_values(lake.bronze) == ["new", "old"]

    def test_crash_during_archiving_does_not_merge_files_twice(self, lake):
        for n in (1, 2):
            write_landing_file(lake, f"requests_daily_{n}.json", [record(None)])
        bronze.merge_pending(lake)
        loaded_files_df = lake.bronze.read_table(bronze.LAST_DELIVERIES)
        lake.landing.file_away(
            loaded_files_df.filter("file_path LIKE '%1.json'"), "interrupted"
        )

        bronze.load_bronze(lake)
        bronze.load_bronze(lake, allow_empty=True)

        assert (read_current_values(lake.bronze), list_pending_files(lake)) == (
            [None],
            [],
        )
        assert len(list_moved_files(lake, "archive")) == 2

    def test_files_added_or_modified_after_merge_are_not_archived(self, lake):
        write_landing_file(lake, "requests_daily_1.json", [record("A")])
        extract_daily(lake, make_source(lake, [record("B")]), DAY)
        bronze.merge_pending(lake)
        write_landing_file(lake, "requests_daily_1.json", [record("C")])
        write_landing_file(lake, "requests_daily_2.json", [record("D")])
        extract_daily(lake, make_source(lake, [record("E")]), DAY)

        bronze.archive_loaded_files(lake, lake.bronze)
        assert list_moved_files(lake, "archive") == []
        bronze.load_bronze(lake)
        assert (read_current_values(lake.bronze), list_pending_files(lake)) == (
            list("ABCDE"),
            [],
        )

    def test_archives_only_merged_pages_of_partially_corrupt_extract(self, lake):
        write_landing_file(lake, "requests_daily_1.pages/part-0", [record("A")])
        # Synthetic malformed input: a truncated page.
        write_landing_file(
            lake, "requests_daily_1.pages/part-1", json.dumps([record("B")])[:-1]
        )
        bronze.load_bronze(lake)
        assert (read_current_values(lake.bronze), list_pending_files(lake)) == (
            ["A"],
            [],
        )
        assert list_moved_files(lake, "quarantine") == ["requests_daily_1.pages"]
        bronze.rebuild_bronze(lake)
        assert read_current_values(lake.bronze) == ["A"]

    def test_schema_evolution_applies_to_later_extracts_but_not_silver(self, lake):
        seed_bronze(lake, [record("old")])
        write_landing_file(
            lake,
            "requests_daily_1.json",
            [record("A", place={"x": 1.5}, tags=["t", 7])],
        )
        bronze.load_bronze(bronze.with_inferred_schema(lake))

        schema = lake.raw_table().schema
        bronze.backfill(
            lake, TableSource(frame(lake.spark, [record("B", tags=[])], schema)), AS_OF
        )
        extract_daily(
            lake, TableSource(frame(lake.spark, [record("C", tags=["c"])], schema)), DAY
        )
        bronze.load_bronze(lake)
        assert rows(
            lake.bronze.read_table(REQUESTS), "sr_number", "place.x", "tags"
        ) == [
            ("A", "1.5", ["t", "7"]),
            ("B", None, []),
            ("C", None, ["c"]),
            ("old", None, None),
        ]
        assert silver.build_silver(lake) == 4
        assert "tags" not in lake.silver.read_table(REQUESTS).columns

    def test_archive_replay_matches_sequential_loads(self, lake):
        batches = {
            date(2025, 4, 1): [
                record("A", "3"),
                record("B", "1"),
                record(None),
                record(None),
            ],
            date(2025, 4, 2): [record("A", "1"), record("A", "2"), record(None)],
        }
        for day, batch in batches.items():
            write_landing_file(lake, f"requests_daily_{day}.json", batch)
            bronze.load_bronze(lake)
        loaded_rows = rows(lake.bronze.read_table(REQUESTS))
        bronze.replay_archive(lake, lake.landing.read_archive())
        assert rows(lake.bronze.read_table(REQUESTS)) == loaded_rows
        assert rows(bronze.read_history(lake)) == rows(lake.landing.read_archive())

    def test_rebuild_restores_lost_bronze_including_backfill_and_history(self, lake):
        bronze.backfill(
            lake, make_source(lake, [record("A", "9"), record("B", "1")]), AS_OF
        )
        assert rows(bronze.read_history(lake)) == []
        write_landing_file(
            lake, "requests_daily_2025-05-01.json", [record("A", "2"), record("C")]
        )
        bronze.load_bronze(lake)
        expected = rows(lake.bronze.read_table(REQUESTS)), rows(
            bronze.read_history(lake)
        )

        lake.bronze = Layer(lake.root / "replacement")
        bronze.rebuild_bronze(lake)
        assert (
            rows(lake.bronze.read_table(REQUESTS)),
            rows(bronze.read_history(lake)),
        ) == expected

    def test_rebuild_after_interrupted_load_loses_no_files(self, lake):
        write_landing_file(lake, "requests_daily_1.json", [record("A")])
        bronze.merge_pending(lake, load_id="today")
        bronze.rebuild_bronze(lake)
        bronze.load_bronze(lake, load_id="today")
        assert (read_current_values(lake.bronze), list_pending_files(lake)) == (
            ["A"],
            [],
        )
        assert values(bronze.read_history(lake)) == ["A"]


class TestSilver:
    def test_failed_validation_leaves_staging_queryable_and_live_table_intact(
        self, spark, lake
    ):
        silver.validate_and_promote(lake.silver, conform(frame(spark, [record("A")])))
        with pytest.raises(DuplicateKeysError):
            silver.validate_and_promote(
                lake.silver, conform(frame(spark, [record("B")] * 2))
            )
        assert read_current_values(lake.silver) == ["A"]
        assert values(spark.table(silver.STAGING_VIEW)) == ["B", "B"]
        assert silver.validate_and_promote(lake.silver, conform(frame(spark, []))) == 0
        assert read_current_values(lake.silver) == []

    def test_strict_build_validates_only_latest_versions(self, lake):
        seed_bronze(
            lake, [record("A", "2025-04-01", latitude="x"), record("A", "2025-04-02")]
        )
        assert silver.build_silver(lake, strict=True) == 1
        seed_bronze(lake, [record("B", latitude="38,3")])
        with pytest.raises(UnparseableValuesError):
            silver.build_silver(lake, strict=True)
        assert read_current_values(lake.silver) == ["A"]
        assert rows(lake.rejects.read_table(silver.UNREADABLE)) == [
            ("B", "latitude", "38,3")
        ]


class TestRefresh:
    OLD = [
        record("moves", ward="1", sr_type="Hole", status="Open"),
        record("leaves", ward="2", sr_type="Lamp", closed_date="2025-05-03"),
        record(
            "stays", ward="3", sr_type="Hole", status="Done", closed_date="2025-05-01"
        ),
    ]
    BATCH = [
        record(
            "moves", "2020-01-01", ward="3", sr_type="Hole", closed_date="2025-05-08"
        ),
        record("leaves", created_date=None),
        record("joins", created_date="2025-05-02", latitude="38.3", longitude="-41.2"),
    ]

    @pytest.fixture(autouse=True)
    def published(self, lake):
        seed_bronze(lake, self.OLD)
        silver.build_silver(lake)
        gold.build_gold(lake)

    def assert_equals_a_rebuild(self, lake):
        merged_df = upsert_latest(
            frame(lake.spark, self.OLD), frame(lake.spark, self.BATCH)
        )
        refreshed_df = lake.silver.read_table(REQUESTS)
        assert rows(refreshed_df) == rows(current_requests(merged_df))
        for name in gold_reports.GOLD_TABLES:
            assert rows(lake.gold.read_table(name)) == rows(
                getattr(gold_reports, name)(refreshed_df)
            )

    def test_applies_changes_once_without_rebuild(self, lake, monkeypatch):
        monkeypatch.setattr(gold, "build_gold", crash)
        silver.refresh_silver(lake, frame(lake.spark, self.BATCH))
        gold.refresh_gold(lake)
        gold.refresh_gold(lake)
        self.assert_equals_a_rebuild(lake)
        assert rows(lake.gold.read_table("response_time_by_type")) == [("Hole", 4.5, 2)]

    def test_rebuilds_gold_after_missed_refresh(self, lake):
        for batch in (self.BATCH[:1], self.BATCH[1:]):
            silver.refresh_silver(lake, frame(lake.spark, batch))
        gold.refresh_gold(lake)
        self.assert_equals_a_rebuild(lake)


class TestReport:
    def page(self, lake):
        (file,) = local(lake.report(DAY).folder).glob("*.html")
        return file.read_text(encoding="utf-8")

    def test_publishes_one_page_per_day_with_both_date_formats_and_escaped_labels(
        self, lake
    ):
        for sr_type in ("Hole", "<b>Lamp", "<b>Lamp"):
            requests_df = frame(
                lake.spark, [record("A", sr_type=sr_type, ward="7"), record("B")]
            )
            lake.silver.replace_table(REQUESTS, conform(requests_df))
            digest.publish_digest(lake, DAY)
        for text in (
            "2025-04-30",
            "April 30, 2025",
            "&lt;b&gt;Lamp",
            "Ward 7",
            "no type given",
        ):
            assert text in self.page(lake)
        assert len(list_moved_files(lake, "superseded")) == 1


class TestDailyRun:
    def outcomes(self, lake, attempt):
        journal_df = daily.read_journal(lake, DAY).filter(f"attempt = {attempt}")
        outcome_by_step = dict(rows(journal_df, "step", "outcome"))
        return [outcome_by_step.get(step) for step in daily.STEPS]

    def test_failed_step_stops_run_before_reporting(self, lake):
        with pytest.raises(StepFailedError, match="bronze") as exc_info:
            daily.run_daily(lake, make_source(lake, []), AS_OF)
        assert isinstance(exc_info.value.__cause__, EmptyBatchError)
        assert self.outcomes(lake, 1) == [
            "done",
            "failed",
            "not_run",
            "not_run",
            "not_run",
        ]
        assert not lake.report(DAY).folder.exists()

    def test_retries_empty_extract_after_source_recovers(self, lake):
        steps = {name: daily.STEPS[name] for name in ("extract", "bronze")}
        with pytest.raises(StepFailedError):
            daily.run_daily(lake, make_source(lake, []), AS_OF, steps)
        daily.run_daily(lake, make_source(lake, [record("A")]), AS_OF, steps)
        assert read_current_values(lake.bronze) == ["A"]

    def test_crash_between_step_and_journal_write_does_not_merge_twice(self, lake):
        def load_then_crash(*args):
            daily.STEPS["bronze"](*args)
            raise SimulatedCrash

        source = make_source(lake, [record("A"), record(None)])
        with pytest.raises(SimulatedCrash):
            daily.run_daily(
                lake, source, AS_OF, {**daily.STEPS, "bronze": load_then_crash}
            )
        daily.run_daily(lake, source, AS_OF)
        daily.run_daily(lake, source, AS_OF, dict.fromkeys(daily.STEPS, crash))

        assert read_current_values(lake.bronze) == [None, "A"]
        assert self.outcomes(lake, 2) == ["kept", "done", "done", "done", "done"]
        assert self.outcomes(lake, 3) == ["kept"] * 5

    def test_incremental_run_rebuilds_only_when_required(self, lake, monkeypatch):
        def run_incremental(day, *records):
            source = make_source(lake, records)
            as_of = datetime(2025, 5, day + 1)
            daily.run_daily(lake, source, as_of, daily.INCREMENTAL_STEPS)
            return rows(lake.gold.read_table("requests_by_ward"))

        assert run_incremental(1, record("A", "2025-05-01", ward="1")) == [("1", 1)]
        with monkeypatch.context() as patch:
            patch.setattr(silver, "build_silver", crash)
            patch.setattr(gold, "build_gold", crash)
            assert run_incremental(2, record("A", "2025-05-02", ward="2")) == [("2", 1)]
        write_landing_file(lake, "requests_daily_extra.json", [record("B", ward="2")])
        bronze.load_bronze(lake)
        assert run_incremental(3, record("C", "2025-05-03", ward="2")) == [("2", 3)]
