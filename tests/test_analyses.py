"""Test analyses and SQL queries on a lake populated by the pipeline jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from requestlake.cli import main
from requestlake.models.zones import city_bounding_box
from requestlake.plans import analyses, bronze, gold, silver
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.sources.paged import TableSource
from tests.awkward_data import write_data
from tests.support import write_landing_file, frame, record, rows, make_silver

TODAY = date(2025, 5, 1)
POTHOLE_FIELDS = {
    "sr_type": "Hole",
    "owner_department": "Roads",
    "status": "Open",
    "street_address": "1 N ELM ST",
    "ward": "7",
    "latitude": "38.36",
    "longitude": "-41.25",
    "duplicate": False,
}
EARLY_FIELDS = POTHOLE_FIELDS | {"created_date": "2025-04-28T08:00:00"}
CLOSED_FIELDS = EARLY_FIELDS | {"status": "Completed", "closed_date": "2025-04-30"}
BATCHES = {
    date(2025, 4, 28): [
        record("A", "2025-04-28T08:00:00", **EARLY_FIELDS),
        record(None),
    ],
    date(2025, 4, 30): [
        record("A", **CLOSED_FIELDS),
        record("B", parent_sr_number="A", **POTHOLE_FIELDS),
        record("C", status="Completed", latitude="38.37", longitude="-41.26"),
    ],
}
# Synthetic landing files that have not been ingested yet; two are malformed.
PENDING_FILES = {
    "requests_daily_1.json": '[{"ward": 7}]',
    "requests_daily_2.json": "[{",
    "requests_daily_3.json": "",
    "notes.txt": "call back",
}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("analyses") / "city lake"))
    for day, batch in BATCHES.items():
        write_landing_file(lake, f"requests_daily_{day}.json", batch)
    bronze.load_bronze(lake)
    silver.build_silver(lake)
    gold.build_gold(lake)
    for name, body in PENDING_FILES.items():
        write_landing_file(lake, name, body)
    return lake


@pytest.fixture(scope="module")
def same_data(city, tmp_path_factory):
    """Write the data delivered to the `city` lake as a dataset directory."""
    archive = [
        row | {"extract_date": day} for day, batch in BATCHES.items() for row in batch
    ]
    return write_data(
        tmp_path_factory.mktemp("snapshot"),
        bronze_requests=city.bronze.read_table(REQUESTS).toArrow().to_pylist(),
        archived_records=archive,
        landing_files=[
            {"file_path": name, "body": body} for name, body in PENDING_FILES.items()
        ],
    )


@pytest.fixture(scope="module")
def outcomes(city):
    inputs = analyses.AnalysisInputs(city, TODAY, recent=date(2025, 4, 29))

    def run_analysis(analysis):
        return analysis(inputs).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_analysis, analysis)
            for name, analysis in analyses.ANALYSES.items()
        }


def test_published_analyses_can_be_joined_with_other_layers_in_sql(
    spark, city, tmp_path
):
    root_args = ["--root", city.root.path]
    output_path = str(tmp_path / "result")
    main(
        [
            "analyze",
            "backlog_aging",
            "delivery_lag",
            "--as-of",
            "2025-05-20",
            *root_args,
        ]
    )
    statement = """
        SELECT age_band, sr_number, ward
        FROM analyses_backlog_aging JOIN silver_service_requests ON sr_number = oldest_sr_number
    """
    main(["sql", statement, "--output", output_path, *root_args])
    assert rows(spark.read.parquet(output_path)) == [
        ("8-30", "B", "7"),
        ("8-30", "C", "Unknown"),
    ]
    assert "delivery_lag" in city.analyses.current().tables


def test_shared_views_reflect_each_gold_rebuild(spark, lake, tmp_path):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path / 'catalog'}'")
    main(["share", "--database", "dashboards", "--root", lake.root.path])
    for requests in ([POTHOLE_FIELDS], [POTHOLE_FIELDS, CLOSED_FIELDS], []):
        lake.silver.replace_table(REQUESTS, make_silver(spark, requests))
        gold.build_gold(lake)
        expected_counts = [("7", len(requests))] if requests else []
        assert rows(spark.table("dashboards.requests_by_ward")) == expected_counts
        assert rows(spark.table("dashboards.geo_points")) == sorted(
            ("Hole", "7", 38.36, -41.25, request["status"]) for request in requests
        )


def test_reconcile_detects_conflicting_withdrawn_and_missing_records(spark, city):
    source_records = [
        record("A", **CLOSED_FIELDS),
        record("B", status="Canceled"),
        record("D"),
    ]
    analyses.reconcile(city, TableSource(frame(spark, source_records)))
    reconciliation_df = city.analyses.read_table(analyses.RECONCILIATION)
    assert rows(reconciliation_df, "sr_number", "difference") == [
        ("B", "conflict"),
        ("C", "withdrawn"),
        ("D", "missing"),
    ]


def test_city_bounding_box_includes_outskirts_and_excludes_outliers(spark):
    points = [(38.3 + n / 1000, -41.3 + n / 1000) for n in range(100)]
    points += [(38.45, -41.35), (0, 0), (-41.25, 38.36)]
    requests_df = make_silver(
        spark, [{"latitude": str(y), "longitude": str(x)} for y, x in points]
    )
    (south, north), (west, east) = city_bounding_box(requests_df)
    assert 38 < south < 38.3 and 38.45 < north < 39
    assert -42 < west < -41.35 and -41.2 < east < -41
    assert city_bounding_box(make_silver(spark, [{}])) == ((0, 0), (0, 0))
