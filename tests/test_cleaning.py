from datetime import date, datetime

import pytest
from pyspark.sql.functions import count

from requestlake.errors import DuplicateKeysError, EmptyBatchError
from requestlake.operators import cleaning, filters, quality
from requestlake.operators.versions import latest_per_key
from requestlake.schema import fields_through
from tests.support import frame, record, rows, values

DAY = date(2025, 4, 30)


def test_latest_per_key_keeps_latest_version_and_breaks_ties_in_field_order(spark):
    records = [
        record("newer", "2025-04-02", status="a"),
        record("newer", "2025-04-01", status="z"),
        record("newer", None, status="z"),
        record("tied", status="a", ward="9"),
        record("tied", status="b", ward=None),
        record("undated", None, status="a"),
        record(None, status="a"),
        record(None, status="b"),
    ]
    for ordered_records in (records, records[::-1]):
        latest_df = latest_per_key(frame(spark, ordered_records), n=count("*"))
        assert rows(latest_df, "sr_number", "status", "ward", "n") == [
            (None, "b", None, 2),
            ("newer", "a", None, 3),
            ("tied", "b", None, 2),
            ("undated", "a", None, 1),
        ]


def test_invalid_latest_version_does_not_fall_back_to_older_version(spark):
    records = [
        record("A", "2025-04-01"),
        record("A", "2025-04-02", created_date=None),
        record(""),
    ]
    assert values(cleaning.current_requests(frame(spark, records))) == [""]


def test_unparseable_coordinate_is_treated_as_missing(spark):
    records = [
        record("A", latitude="x", longitude="1"),
        record("B", latitude="0", longitude="999"),
    ]
    silver_df = cleaning.current_requests(frame(spark, records))
    assert rows(silver_df, "latitude", "is_missing_location") == [
        (None, True),
        (0, False),
    ]


def test_pruning_trailing_columns_preserves_remaining_values(spark):
    records_df = frame(
        spark, [record("A", status=s, ward=w) for s, w in ["a9", "b1", "b2"]]
    )
    pruned_df = cleaning.current_requests(records_df.select(*fields_through("status")))
    assert "ward" not in pruned_df.columns
    assert rows(pruned_df) == rows(
        cleaning.current_requests(records_df), *pruned_df.columns
    )


def test_rejected_records_include_all_duplicates_of_skewed_keys(spark, as_if_large):
    records = (
        [record("hot")] * 40
        + [record("bad", created_date="")] * 30
        + [record(None)] * 20
    )
    rejected_df = cleaning.rejected_records(
        frame(spark, [*records, record("A", created_date=None)])
    )
    assert rows(rejected_df.groupBy("reason").count()) == [
        ("null_created_date", 1),
        ("null_key", 20),
        ("superseded", 68),
        ("unreadable_created_date", 1),
    ]


@pytest.mark.parametrize(
    "prepare", [lambda raw_df: raw_df, cleaning.conform], ids=["text", "typed"]
)
def test_time_filters(spark, prepare):
    timestamps = {
        "first": ("2025-04-30", "2025-04-30"),
        "last": (" 2025-04-30 23:59:59.999999", "2025-05-01"),
        "next": ("2025-05-01T00:00:00.000", None),
        "older": ("2025-04-29T23:59:59.999", "2025-04-30T10:00:00.000"),
        "vague": ("2025-04-30T10:00", "2025-04-30T10:00:00.000"),
    }
    df = prepare(
        frame(spark, [record(k, m, created_date=c) for k, (c, m) in timestamps.items()])
    )
    assert values(filters.filter_created_on(df, DAY)) == ["first", "last"]
    assert values(filters.filter_updated_on(df, DAY)) == ["older", "vague"]
    assert values(filters.filter_changed_on(df, DAY)) == [
        "first",
        "last",
        "older",
        "vague",
    ]
    recent_df = filters.filter_trailing_window(df, datetime(2025, 5, 2), days=2)
    assert values(recent_df) == ["first", "last", "next"]


def test_batch_profile_counts_null_keys_as_duplicates(spark):
    batch_df = frame(
        spark, [record(None)] * 3 + [record("A"), record("A"), record("a")]
    )
    profile_df = quality.batch_profile(batch_df)
    assert rows(quality.require_nonempty(profile_df)) == [(6, 3, 0, 4)]
    assert values(quality.quality_findings(profile_df), "message") == [
        "3 records have a null sr_number",
        "4 duplicate sr_number(s) found in source file",
    ]


def test_quality_checks_reject_empty_batches_and_duplicate_keys(spark):
    with pytest.raises(EmptyBatchError):
        quality.require_nonempty(quality.batch_profile(frame(spark, [])))
    with pytest.raises(DuplicateKeysError, match="2 rows but 1 distinct"):
        quality.require_unique(frame(spark, [record("A"), record(None)]))
    assert quality.require_unique(frame(spark, [])) == 0


def test_column_completeness_reports_every_column_of_empty_table(spark):
    profile = rows(quality.column_completeness(frame(spark, [])))
    assert len(profile) == 21
    assert {row[1:] for row in profile} == {(0, 0, 0, 0, None)}
