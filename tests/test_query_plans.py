"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.fs
import pytest

from requestlake import dataset, snapshot
from requestlake.catalog import all_queries
from requestlake.functions.geo import has_valid_coordinates
from requestlake.operators.merge import upsert_latest
from requestlake.operators.sizes import fits_broadcast
from requestlake.reports import activity, audits, gold, history, repeats
from requestlake.schema import ARCHIVE_SCHEMA, COORDINATE_FIELDS, TIME_FIELDS
from requestlake.session import create_literal_df
from requestlake.sources.bodies import parse_records
from requestlake.sources.paged import Extract
from requestlake.storage.scratch import materialize
from tests.support import write_landing_file, frame, get_executed_plan, record, values

DAY = date(2025, 4, 30)


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def silver(spark, folder):
    return materialize(dataset.silver(spark, folder))


def count_scans(plan):
    return plan.count("FileScan")


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of rows written by its shuffles."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        child_total = sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() == "Exchange":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_silver_uses_partial_aggregation_and_one_shuffle(spark, folder):
    plan = get_executed_plan(dataset.silver(spark, folder))
    assert (count_scans(plan), count_shuffles(plan)) == (1, 1)
    assert "partial_max" in plan and "Window" not in plan


def test_silver_filters_do_not_reparse_strings(spark, folder):
    filtered_df = (
        dataset.silver(spark, folder)
        .filter(has_valid_coordinates())
        .filter("closed_date > created_date")
    )
    assert get_executed_plan(filtered_df).count("RLIKE") <= len(
        TIME_FIELDS + COORDINATE_FIELDS
    )
    assert not re.search("Filter .*RLIKE", get_executed_plan(filtered_df))


def test_filter_on_unparsed_column_is_pushed_down_through_cleaning(spark, folder):
    filtered_df = dataset.silver(spark, folder).filter("sr_number = 'RQ-1'")
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(sr_number,RQ-1\)", get_executed_plan(filtered_df)
    )


def test_report_on_leading_columns_prunes_trailing_columns(spark, folder):
    assert "street_address" not in get_executed_plan(
        all_queries()["response_time_by_type"](spark, folder)
    )


def test_gold_aggregates_share_one_column_pruned_scan(silver):
    plan = get_executed_plan(gold.compute_partial_aggregates(silver))
    assert (count_scans(plan), count_shuffles(plan)) == (1, 1)
    assert "sr_number" not in plan


def test_daily_digest_scans_once_with_date_filter_pushdown(silver):
    plan = get_executed_plan(activity.daily_digest(silver, DAY))
    assert count_scans(plan) == 1
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_date" in plan


def test_multiple_daily_extracts_use_one_filtered_scan_and_no_shuffle(spark, folder):
    extracts = [Extract.daily(date(2025, 5, day)) for day in range(1, 21)]
    plan = get_executed_plan(snapshot.source(spark, folder).pages(extracts))
    assert (count_scans(plan), count_shuffles(plan)) == (1, 0)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(created_date,2025-05-01\)", plan
    )


def test_json_body_is_parsed_once_with_downstream_filter(spark, folder):
    records_df = parse_records(dataset.landing_files(spark, folder)).filter(
        "ward = '7'"
    )
    assert get_executed_plan(records_df).count("from_json") == 1


def test_load_lists_and_reads_only_pending_daily_files(lake, monkeypatch):
    names = [
        "requests_daily_1.json",
        "requests_daily_2.pages/part-0",
        "requests_backfill_1.json",
    ]
    for name in [
        *names,
        "requests_backfill_2.pages/part-0",
        "processed/requests_daily_0.json",
    ]:
        write_landing_file(lake, name, [record("A")])
    listed_folders = []
    original_selector = pyarrow.fs.FileSelector

    def spy_selector(path, **options):
        listed_folders.append(Path(path).name)
        return original_selector(path, **options)

    monkeypatch.setattr(pyarrow.fs, "FileSelector", spy_selector)
    assert values(lake.landing.deliveries(), "file_path") == names[:2]
    assert listed_folders == ["landing", "requests_daily_2.pages"]


def test_small_batch_upsert_does_not_shuffle_unmatched_target_keys(spark):
    target_df = materialize(
        spark.range(1_500_000).selectExpr("md5(string(id)) AS key", "id")
    )
    assert not fits_broadcast(target_df.select("key"))
    batch_df = create_literal_df(
        spark, [(target_df.first().key, -1)], "key string, id long"
    )
    merged_df = upsert_latest(target_df, batch_df, "key", "id").selectExpr(
        "min(id)", "count(*)"
    )
    assert "SortMergeJoin" not in get_executed_plan(merged_df)
    assert tuple(merged_df.collect()[0]) == (-1, 1_500_000)
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        merged_df._jdf.queryExecution(), "formatted"
    )
    assert max(map(float, re.findall(r"rowCount=([\d.E+]+)", formatted_plan))) < 50


def test_large_batch_upsert_shuffles_each_side_once(spark, as_if_large):
    target_df = materialize(frame(spark, [record("A"), record("B")]))
    batch_df = materialize(frame(spark, [record("B"), record("B"), record("C")]))
    plan = get_executed_plan(upsert_latest(target_df, batch_df))
    assert (count_scans(plan), count_shuffles(plan)) == (2, 2)


def test_small_files_are_packed_into_one_partition_per_core(spark, lake):
    cores = spark.sparkContext.defaultParallelism
    for n in range(40 * cores):
        write_landing_file(lake, f"requests_daily_{n}.json", [record("A")])
    assert lake.landing.read_landing().rdd.getNumPartitions() == cores


@pytest.mark.parametrize(
    "name", ["daily_top_types", "repeat_addresses", "geo_points_sample"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, folder, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(all_queries()[name](spark, folder)),
    )


@pytest.mark.parametrize(
    "name", ["resolution_rate", "request_status_history", "geo_points_sample"]
)
def test_shared_input_reuses_exchange(spark, folder, name):
    assert "ReusedExchange" in get_executed_plan(all_queries()[name](spark, folder))


def test_nearby_duplicates_do_not_shuffle_requests_once_per_neighboring_cell(spark):
    start = datetime(2025, 4, 1)
    requests = [
        (f"R{n}", f"Type {n % 500}", start + timedelta(minutes=n), 38 + n / 1e6, -41.25)
        for n in range(2000)
    ]
    schema = "sr_number string, sr_type string, created_date timestamp_ntz"
    requests_df = create_literal_df(
        spark, requests, f"{schema}, latitude double, longitude double"
    )
    assert count_shuffled_rows(
        repeats.nearby_duplicate_candidates(requests_df)
    ) < 3 * len(requests)


def test_merge_outcomes_shuffle_records_once_and_preaggregate_hot_keys(spark):
    days = [DAY - timedelta(days=n) for n in range(4)]
    unskewed_records = [
        record(f"R{n}", extract_date=day) for n in range(500) for day in days
    ]
    hot_key_records = [
        record("busy", str(n), extract_date=day) for n in range(1000) for day in days
    ]
    outcomes_df = audits.merge_outcomes_by_day(
        frame(spark, unskewed_records + hot_key_records, ARCHIVE_SCHEMA)
    )
    assert count_shuffled_rows(outcomes_df) < 1.5 * len(unskewed_records)


def test_status_transitions_shuffle_unskewed_records_once(spark):
    records = [
        record(f"R{n}", f"2025-04-0{day}", status=status)
        for n in range(500)
        for day, status in enumerate(["Open", "Held", "Open", "Completed"], start=1)
    ]
    transitions_df = history.status_transitions(frame(spark, records, ARCHIVE_SCHEMA))
    assert count_shuffled_rows(transitions_df) < 1.5 * len(records)


def test_status_transitions_split_hot_keys_and_prune_trailing_columns(
    spark, as_if_large, folder
):
    plan = get_executed_plan(all_queries()["status_transitions"](spark, folder))
    assert re.search(r"Exchange hashpartitioning\(sr_number#\d+, slice", plan)
    assert "created_date" not in plan
