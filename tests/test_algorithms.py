"""Test partitioned operators against plain Python reference implementations."""

import math
import random
from datetime import datetime, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql.functions import lit

from requestlake.operators import proximity
from requestlake.operators.chains import resolve_chain_roots
from requestlake.operators.regions import label_regions
from requestlake.operators.runs import sessionize, compute_value_runs
from requestlake.session import create_literal_df
from tests.support import rows

START = datetime(1969, 12, 31, 20)


def test_value_runs_are_merged_across_slices(spark):
    rng = random.Random(0)
    timeline, expected = [], []
    for key, max_gap_seconds, repeat_prob in [
        ("busy", 40, 0.5),
        ("steady", 200, 0.95),
        ("rare", 9000, 0.5),
    ]:
        time, value, events = START, None, []
        for _ in range(400):
            time += timedelta(seconds=rng.randint(1, max_gap_seconds))
            value = (
                value if rng.random() < repeat_prob else rng.choice([None, "a", "b"])
            )
            events.append((key, time, value))
        timeline += events
        runs = [list(run) for _, run in groupby(events, key=lambda event: event[2])]
        for run, next_run in zip(runs, [*runs[1:], [(key, None, None)]]):
            expected.append((*run[0], *next_run[0][1:], len(run)))
    df = create_literal_df(
        spark, timeline, "key string, time timestamp_ntz, value string"
    )
    columns = ("key", "valid_from", "value", "valid_to", "next_value", "versions")
    assert rows(compute_value_runs(df, "key", "time", "value"), *columns) == sorted(
        expected
    )


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    rng = random.Random(0)
    gap = timedelta(hours=2)
    intervals = [timedelta(0), gap / 7, gap, gap + timedelta(microseconds=1), 3 * gap]
    sessions = [[START]]
    for interval in rng.choices(intervals, k=300):
        time = sessions[-1][-1] + interval
        if interval > gap:
            sessions.append([])
        sessions[-1].append(time)
    events = [(None, time) for session in sessions for time in session]
    df = create_literal_df(spark, events, "key string, time timestamp_ntz")
    result_df = sessionize(df, ["key"], "time", gap_hours=2, n=lit(True))
    assert rows(result_df) == [
        (None, session[0], session[-1], len(session)) for session in sessions
    ]


def test_resolve_chain_roots_handles_long_chains_cycles_and_missing_parents(spark):
    rng = random.Random(0)
    parents = {n: n - 1 for n in range(1, 300)} | {
        0: None,
        300: 300,
        301: 302,
        302: 301,
        303: -1,
    }
    parents |= {n: n - 1 for n in range(304, 320)}
    parents |= {n: n + 1 for n in range(320, 399)} | {399: 301}
    parents |= {n: rng.choice([None, rng.randrange(-20, 600)]) for n in range(400, 600)}

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, "resolved" if parents[node] is None else "dangling"
            node = parents[node]
        return None, None, "cycle"

    result_df = resolve_chain_roots(
        create_literal_df(spark, parents.items(), "id int, up int"), "id", "up"
    )
    assert rows(result_df) == [
        (n, *find_root(n)) for n in sorted(parents) if parents[n] is not None
    ]


def test_label_regions_merges_components_across_all_tile_sizes(spark):
    rng = random.Random(0)
    cells = {cell for cell in product(range(-70, 70), repeat=2) if rng.random() < 0.38}
    cells |= {(500 + n, 9_000 - n) for n in range(20_000)}
    cells |= {(45_000, 90_000), (44_999, -90_000), (-45_000, -90_000)}
    expected, unvisited = [], set(cells)
    for min_cell in sorted(cells):
        frontier = [min_cell] if min_cell in unvisited else []
        unvisited.discard(min_cell)
        while frontier:
            y, x = frontier.pop()
            expected.append((y, x, *min_cell))
            neighbours = unvisited.intersection(
                product((y - 1, y, y + 1), (x - 1, x, x + 1))
            )
            unvisited -= neighbours
            frontier += neighbours
    labelled_df = label_regions(
        create_literal_df(spark, cells, "cell_y int, cell_x int")
    )
    assert rows(labelled_df) == sorted(expected)


def _metres_between(a, b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def _make_random_requests():
    rng = random.Random(0)
    point_samplers = [
        lambda: (38.36, -41.25),
        lambda: (rng.gauss(38.36, 0.001), rng.gauss(-41.25, 0.001)),
        lambda: (rng.gauss(0, 0.001), rng.gauss(0, 0.001)),
        lambda: (rng.gauss(-70, 0.001), rng.gauss(0, 0.003) % 360 - 180),
        lambda: (min(90, rng.gauss(89.999, 0.001)), rng.uniform(-180, 180)),
        lambda: (max(-90, rng.gauss(-89.999, 0.001)), rng.choice([-180, 0, 77, 180])),
    ]
    return sorted(
        (
            START + timedelta(hours=12 * rng.randrange(25)),
            f"R{n}",
            rng.choice("ab"),
            *sample_point(),
        )
        for n, sample_point in enumerate(rng.choices(point_samplers, k=1500))
    )


def _check_previous_nearby(spark):
    requests = _make_random_requests()
    expected = {}
    for index, (time, key, sr_type, *point) in enumerate(requests):
        for other_time, other_key, other_type, *other_point in requests[:index]:
            if other_type == sr_type and time - other_time <= timedelta(hours=72):
                if (distance := _metres_between(point, other_point)) <= 100:
                    expected[key] = (key, other_key, pytest.approx(distance, abs=1e-6))
    base_schema = "created_date timestamp_ntz, sr_number string, sr_type string"
    df = create_literal_df(
        spark, requests, f"{base_schema}, latitude double, longitude double"
    )
    result_df = proximity.find_previous_nearby(df, radius_m=100, hours=72).drop(
        "hours_apart"
    )
    assert rows(result_df) == [expected[key] for key in sorted(expected)]


def test_previous_nearby_is_exact_for_dense_clusters_poles_and_antimeridian(spark):
    _check_previous_nearby(spark)


def test_previous_nearby_is_exact_across_slices(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(proximity, "SLICE_ROWS", 16)
    _check_previous_nearby(spark)


def _links(spark, requests):
    timestamped_rows = [
        (key, sr_type, None if hour is None else START + timedelta(hours=hour), *point)
        for key, sr_type, hour, *point in requests
    ]
    base_schema = "sr_number string, sr_type string, created_date timestamp_ntz"
    df = create_literal_df(
        spark, timestamped_rows, f"{base_schema}, latitude double, longitude double"
    )
    return rows(proximity.find_previous_nearby(df, radius_m=100, hours=72))


@pytest.mark.parametrize("slice_rows", [2, proximity.SLICE_ROWS])
def test_previous_nearby_handles_nulls_and_duplicate_keys(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(proximity, "SLICE_ROWS", slice_rows)
    requests = [
        ("untimed", "a", None, 0, 0),
        ("", "a", 0, 0, 0),
        (None, "a", 1, 0, 0),
        ("twice", "a", 2, 0, 0),
        ("twice", "a", 2, 0, 0),
        ("retyped", "a", 9, 0, 0),
        (None, "b", 0, 0, 0),
        ("retyped", "b", 3, 0, 0),
    ]
    for sr_type, latitude in [(None, 0), ("a", None), ("a", 91), ("a", math.nan)]:
        requests += [
            ("unfit", sr_type, 4, latitude, 0),
            ("unfit too", sr_type, 5, latitude, 0),
        ]
    assert _links(spark, requests) == [
        (None, "", 0, 1),
        ("retyped", None, 0, 3),
        ("twice", "twice", 0, 0),
    ]
    assert _links(spark, []) == []


def test_previous_nearby_matches_across_slices_of_adjacent_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "SLICE_ROWS", 16)
    dense_requests = [(f"R{n:03d}", "a", 1, 38.362, -41.25) for n in range(200)]
    sparse_requests = [
        ("first", "a", 0, 38.36, -41.25),
        ("last", "a", 72, 38.36, -41.25),
    ]
    dense_links = [(f"R{n:03d}", f"R{n - 1:03d}", 0, 0) for n in range(1, 200)]
    assert _links(spark, dense_requests + sparse_requests) == [
        *dense_links,
        ("last", "first", 0, 72),
    ]
