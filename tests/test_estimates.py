"""Test approximate aggregations and sampling against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from requestlake import dataset
from requestlake.expected_sql import expected_sql
from requestlake.reports import estimates, geography, queries
from requestlake.schema import ARCHIVE_SCHEMA
from tests.awkward_data import write_edge_case_data
from tests.support import frame, record, rows, run_sql, make_silver

SILVER_SUBQUERY = f"({expected_sql('build_silver')})"


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, spark, test_data, tmp_path_factory):
    if request.param == "awkward":
        return write_edge_case_data(tmp_path_factory.mktemp("awkward"))
    return test_data / request.param


def about(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_approx_batch_profile_estimates_per_batch_and_cumulative_distinct_keys(
    spark, folder
):
    keys_by_day = defaultdict(list)
    for day, key in rows(
        run_sql("SELECT extract_date, sr_number FROM archived_records", folder)
    ):
        keys_by_day[day].append(key)
    expected, seen_keys = [], set()
    for day, keys in keys_by_day.items():
        distinct_keys = set(keys) - {None}
        seen_keys |= distinct_keys
        expected.append(
            (day, len(keys), about(len(distinct_keys)), about(len(seen_keys)))
        )
    assert rows(queries.approx_batch_profile(spark, str(folder))) == expected


def test_approx_key_count_includes_empty_string_and_excludes_null(spark):
    records = [
        record(key, extract_date=date(2025, 1, day))
        for key, day in [(None, 1), ("", 2)]
    ]
    profile_df = estimates.approx_batch_profile(frame(spark, records, ARCHIVE_SCHEMA))
    assert rows(profile_df, "approx_keys", "approx_keys_to_date") == [(0, 0), (1, 1)]


def test_approx_distinct_addresses_is_close_to_exact_rollup(spark, folder):
    exact_sql = f"""
        SELECT ward, month, count(*), count(DISTINCT address)
        FROM (
            SELECT ward, date_trunc('month', created_date)::DATE AS month,
                   regexp_replace(trim(lower(street_address), ' '), ' +', ' ', 'g') AS address
            FROM {SILVER_SUBQUERY}
        )
        WHERE address != ''
        GROUP BY ROLLUP (ward, month)
    """
    expected = [(*row[:3], about(row[3])) for row in rows(run_sql(exact_sql, folder))]
    assert rows(queries.approx_distinct_addresses(spark, str(folder))) == expected


def test_approx_percentile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = f"""
        SELECT ward, sr_type,
               list_sort(list((epoch_us(closed_date) - epoch_us(created_date)) / 3.6e9))
        FROM {SILVER_SUBQUERY}
        WHERE closed_date IS NOT NULL
        GROUP BY ALL
    """
    actual = rows(queries.approx_close_time_percentiles(spark, str(folder)))
    for row, (ward, sr_type, hours) in zip(
        actual, rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert row[:3] == (ward, sr_type, len(hours))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.01) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(hours)), len(hours))
            assert hours[min_rank - 1] - 1e-6 <= estimate <= hours[max_rank - 1] + 1e-6


def test_heavy_hitters_match_exact_counts(spark, folder):
    records = rows(
        run_sql("SELECT sr_number, street_address FROM archived_records", folder)
    )
    counts = Counter(
        pair for row in records for pair in zip(("sr_number", "street_address"), row)
    )
    expected = [
        (*k, n)
        for k, n in counts.items()
        if k[1] is not None and n * 100 >= len(records)
    ]
    assert rows(queries.approx_heavy_keys(spark, str(folder))) == sorted(expected)


def test_heavy_hitters_include_values_at_one_percent_threshold(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 203 THEN 'early' ELSE string(id) END"
    records_df = spark.range(0, 20_000, numPartitions=7).selectExpr(
        f"{key_expr} AS sr_number"
    )
    heavy_hitters_df = estimates.approx_heavy_keys(records_df, fields=("sr_number",))
    assert rows(heavy_hitters_df, "value", "approx_rows") == [
        ("early", 200),
        ("spread", 200),
    ]


def test_sample_is_stratified_by_ward_and_weighted_to_population(spark, folder):
    columns = "sr_number, sr_type, ward, latitude, longitude, status"
    population = rows(
        run_sql(
            f"SELECT {columns} FROM {SILVER_SUBQUERY} WHERE NOT is_missing_location",
            folder,
        )
    )
    sample = rows(queries.geo_points_sample(spark, str(folder)))
    assert len({row[:-1] for row in sample} & set(population)) == len(sample)
    population_sizes, sample_sizes = (
        Counter(row[2] for row in points) for points in (population, sample)
    )
    assert sample_sizes == {
        ward: min(size, 200) for ward, size in population_sizes.items()
    }
    assert all(
        row[-1] == population_sizes[row[2]] / sample_sizes[row[2]] for row in sample
    )
    for sr_type, count in Counter(row[1] for row in population).items():
        weighted_count = sum(row[-1] for row in sample if row[1] == sr_type)
        assert abs(weighted_count - count) <= 0.02 * len(population)


def test_sample_is_independent_of_row_order(spark, test_data):
    silver_df = dataset.silver(spark, str(test_data / "sf0.001"))
    sample_df = geography.geo_points_sample(silver_df, per_ward=3)
    assert rows(sample_df) == rows(
        geography.geo_points_sample(silver_df.repartition(5), per_ward=3)
    )


def test_approx_distinct_addresses_returns_grand_total_without_addresses(spark):
    sketches_df = estimates.address_sketches(make_silver(spark, [{}]))
    assert rows(estimates.approx_distinct_addresses(sketches_df)) == [
        (None, None, 0, 0)
    ]
