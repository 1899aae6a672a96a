"""Tests for subtle edge cases in report definitions, with hand-computed expected values."""

from datetime import date

import pytest

from requestlake.operators.ranking import sort_with_position
from requestlake.reports import activity, audits, backlog, gold, history, hygiene
from requestlake.schema import ARCHIVE_SCHEMA
from requestlake.snapshot import CITY
from tests.support import frame, record, rows, make_silver, values

DAY = date(2025, 4, 30)


def test_mean_response_days_round_half_up(spark):
    requests = [{"closed_date": "2025-05-01"}] * 199 + [
        {"closed_date": "2025-05-02"},
        {},
    ]
    assert rows(gold.response_time_by_type(make_silver(spark, requests))) == [
        (None, 1.01, 200)
    ]


def test_open_count_uses_null_closed_date_regardless_of_status(spark):
    requests = [{"status": "Completed"}] * 2 + [
        {"status": "Open", "closed_date": "2025-05-01"}
    ]
    assert rows(gold.daily_volume(make_silver(spark, requests))) == [(DAY, 3, 2)]


def test_digest_reports_zero_counts_for_day_without_activity(spark):
    digest_df = activity.daily_digest(make_silver(spark, [{}]), date(2025, 5, 5))
    assert rows(digest_df, "section", "rank", "value", "value_text", "pct_of_max") == [
        ("new", None, 0, "0", None),
        ("updated", None, 0, "0", None),
    ]


def test_ward_ranking_breaks_ties_lexicographically_and_excludes_unknown(spark):
    wards = [None] * 1200 + ["9", "9", "9", "10", "3", "4", "5", "6"]
    digest_df = activity.daily_digest(
        make_silver(spark, [{"ward": ward} for ward in wards]), DAY
    )
    assert values(digest_df.filter("section = 'new'"), "value_text") == ["1,208"]
    assert rows(
        digest_df.filter("section = 'top_wards'"), "rank", "label", "pct_of_max"
    ) == [
        (1, "Ward 9", 100),
        (2, "Ward 10", 33),
        (3, "Ward 3", 33),
        (4, "Ward 4", 33),
        (5, "Ward 5", 33),
    ]


def test_percentiles_are_not_interpolated(spark):
    days = (1, 2, 3, 4, 5, 11, 12, 13, 14, 30)
    requests = [{"closed_date": f"2025-05-{day:02d}"} for day in days]
    assert rows(backlog.close_time_percentiles(make_silver(spark, requests))) == [
        (None, 10, 5, 14, 30, 30)
    ]


def test_closure_survival_censors_open_requests_at_current_age(spark):
    closed_dates = ["2025-05-01", None, None, "2025-05-05", "2025-04-01"]
    silver_df = make_silver(
        spark, [{"closed_date": closed_date} for closed_date in closed_dates]
    )
    assert rows(
        backlog.closure_survival(silver_df, as_of=date(2025, 5, 2)).drop("sr_type")
    ) == [
        (1, 4, 1, 0.75),
        (5, 1, 1, 0.0),
    ]


def test_ward_response_index_adjusts_for_request_type_mix(spark):
    closed_dates = {"quick": "2025-05-01", "slow": "2025-05-10"}
    ward_types = [("1", "quick"), ("1", "quick"), ("1", "slow"), ("2", "slow")]
    requests = [
        {"ward": ward, "sr_type": sr_type, "closed_date": closed_dates[sr_type]}
        for ward, sr_type in ward_types
    ]
    index_df = backlog.ward_response_index(make_silver(spark, requests))
    assert values(index_df, "avg_days") == [4, 10]
    assert values(index_df, "response_index") == pytest.approx([1, 1])


def test_late_arriving_version_changes_history_but_not_snapshots(spark):
    versions = [(1, 1, "Open"), (3, 3, "Completed"), (9, 2, "Held")]
    records = [
        record(
            "A",
            f"2025-04-0{modified_day}",
            status=status,
            extract_date=date(2025, 4, extract_day),
        )
        for extract_day, modified_day, status in versions
    ]
    archive_df = frame(spark, records, ARCHIVE_SCHEMA)
    snapshots = rows(
        history.status_snapshots_by_day(archive_df), "extract_date", "status"
    )
    assert [(day.day, status) for day, status in snapshots] == [
        (1, "Open"),
        (3, "Completed"),
        (9, "Completed"),
    ]
    assert rows(history.status_transitions(archive_df)) == [
        ("Held", "Completed", 1, 1, 24),
        ("Open", "Held", 1, 1, 24),
    ]


@pytest.mark.parametrize("flooding", [[], ["A"], [None, ""]])
def test_transitions_handle_nulls_and_ties_regardless_of_skew(spark, flooding):
    versions = [
        ("2025-04-01", {"status": "Open"}),
        ("2025-04-02", {"status": "Open"}),
        ("2025-04-03", {"sr_type": "Tree"}),
        ("2025-04-03 00:00:00", {"sr_type": "Road", "status": "Lost by its type"}),
        ("2025-04-04", {"status": "Open"}),
        ("2025-04-04", {"status": "Lost by its status", "origin": "Web"}),
        ("2025-04-05", {}),
        ("2025-04-05", {}),
        ("2025-04-06", {"status": ""}),
        ("soon", {"status": "Unreadable"}),
        (None, {"status": "Untimed"}),
    ]
    records = [
        record(key, modified_at, **fields)
        for key in ("A", "", None)
        for modified_at, fields in versions
    ]
    records += [record(key, "2025-04-01", status="Open") for key in flooding] * 4000
    assert rows(history.status_transitions(frame(spark, records, ARCHIVE_SCHEMA))) == [
        (None, "", 2, 2, 24),
        (None, "Open", 2, 2, 24),
        ("Open", None, 4, 2, 36),
    ]


def test_empty_archive_has_no_transitions(spark):
    assert rows(history.status_transitions(frame(spark, [], ARCHIVE_SCHEMA))) == []


def test_late_open_requests_use_per_type_threshold(spark):
    base_fields = {"created_date": "2025-04-20"}
    closed_requests = [
        {"closed_date": "2025-04-29"},
        {"sr_type": "Tree", "closed_date": "2025-04-30"},
    ]
    open_requests = [{}, {"sr_type": "Tree"}, {"sr_type": "Never closed"}]
    silver_df = make_silver(
        spark, [base_fields | fields for fields in closed_requests + open_requests]
    )
    assert rows(backlog.late_open_requests(silver_df, DAY)) == [
        ("R00002", None, None, 10, 9)
    ]


def test_merge_overwrites_are_counted_per_field(spark):
    batches = [
        [{"ward": "1"}],
        [{"city": "x"}, {"ward": "lost within its batch"}],
        [{"city": "y"}],
    ]
    records = [
        record(key, extract_date=date(2025, 5, day), **fields)
        for day, batch in enumerate(batches, start=1)
        for fields in batch
        for key in ("A", None)
    ]
    overwritten_df = audits.overwritten_fields(frame(spark, records, ARCHIVE_SCHEMA))
    assert rows(overwritten_df) == [("city", 1, 1, 0), ("ward", 0, 0, 1)]


@pytest.mark.parametrize("flooding", [[], ["A"], [None, ""]])
def test_merge_outcomes_handle_nulls_and_duplicates_regardless_of_skew(spark, flooding):
    batches = [
        [
            record("A", "2"),
            record("A", "1"),
            record("", None),
            record(None),
            record(None, None),
        ],
        [record("A", "2"), record("A", "2"), record("", None), record(None)],
        [
            record("A", "2"),
            record("A", "2", parent_sr_number=""),
            record("", ""),
            record(None),
        ],
        [record("A", "10"), record("", None), record(None)],
    ]
    hot_key_records = [{"sr_number": key} for key in flooding] * 1000
    records = [
        fields | {"extract_date": date(2025, 5, day)}
        for day, batch in enumerate(batches, start=1)
        for fields in batch + hot_key_records
    ]
    assert rows(
        audits.merge_outcomes_by_day(frame(spark, records, ARCHIVE_SCHEMA))
    ) == [
        (
            date(2025, 5, 1),
            5 + len(hot_key_records),
            2 + len(hot_key_records),
            3,
            0,
            0,
            0,
        ),
        (
            date(2025, 5, 2),
            4 + len(hot_key_records),
            1 + len(hot_key_records),
            1,
            0,
            2,
            0,
        ),
        (
            date(2025, 5, 3),
            4 + len(hot_key_records),
            1 + len(hot_key_records),
            1,
            2,
            0,
            0,
        ),
        (date(2025, 5, 4), 3 + len(hot_key_records), len(hot_key_records), 1, 0, 0, 2),
    ]


def test_empty_archive_has_no_merge_outcomes(spark):
    assert rows(audits.merge_outcomes_by_day(frame(spark, [], ARCHIVE_SCHEMA))) == []


def test_label_variants_map_to_most_frequent_spelling(spark):
    wards = [{"ward": ward} for ward in ("7", "7", "07", "70", "0", "")]
    statuses = [{"status": status} for status in ("On Hold", " ON  HOLD")]
    assert rows(hygiene.label_variants(make_silver(spark, wards + statuses))) == [
        ("status", "On Hold", 1, " ON  HOLD", 1),
        ("ward", "07", 1, "7", 2),
    ]


@pytest.mark.parametrize("block", [1, 10, 1_000_000])
def test_detects_sequence_gaps_within_and_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(hygiene, "SERIALS_PER_BLOCK", block)
    keys = [
        "RQ-01",
        "RQ-01",
        " rq-2 ",
        "RQ-4",
        "RQ-9",
        "RQ-10",
        "RQ-35",
        "RQ-999999999999",
    ]
    keys += [
        "X3",
        "X5",
        "RQ25-0001",
        "RQ25-0005",
        "7000000000001a",
        "7000000000003A",
        "RQ-3-3",
    ]
    unnumbered_keys = ["", "RQ-", "RQ-" + "9" * 30]
    gaps_df = hygiene.missing_request_numbers(
        frame(spark, map(record, [*keys, *unnumbered_keys, None]))
    )
    assert values(gaps_df.filter("series IS NULL"), "unnumbered") == unnumbered_keys
    assert rows(gaps_df.drop("unnumbered").dropna()) == [
        ("#A", 7_000_000_000_002, 7_000_000_000_002, 1),
        ("RQ-#", 3, 3, 1),
        ("RQ-#", 5, 8, 4),
        ("RQ-#", 11, 34, 24),
        ("RQ-#", 36, 999_999_999_998, 999_999_999_963),
        ("RQ25-#", 2, 4, 3),
        ("X#", 4, 4, 1),
    ]


def test_sort_with_position_orders_and_numbers_rows(spark):
    totals_df = spark.sql(
        "VALUES (NULL, 5), ('3', 5), ('9', 1), ('10', 5), ('2', 8) AS t(ward, n)"
    )
    actual = [
        (row.position, row.ward)
        for row in sort_with_position(totals_df, "n", "ward").collect()
    ]
    assert actual == list(enumerate(["2", "10", "3", None, "9"], start=1))


def test_recovers_locations_by_coordinate_swap_with_address_fallback(spark):
    locations = [
        ("1 Elm St", "38.1", "-41.1"),
        ("1 Elm St", "38.1", "-41.1"),
        ("1 Elm St", "38.2", "-41.2"),
        ("1 Elm St", "-41.3", "38.3"),
        ("1  ELM ST", "0", "0"),
        ("1 Elm St", None, "-41.5"),
        ("", None, None),
        ("", "38.4", "-41.4"),
    ]
    requests = [
        dict(zip(("street_address", "latitude", "longitude"), location))
        for location in locations
    ]
    assert rows(hygiene.recover_locations(make_silver(spark, requests), CITY)) == [
        ("R00003", "swapped", 38.3, -41.3),
        ("R00004", "address", 38.1, -41.1),
        ("R00005", "address", 38.1, -41.1),
        ("R00006", "none", None, None),
    ]
