"""Tests for JSON parsing and the landing zone. The malformed file bodies are synthetic."""

import json
import sys
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from requestlake.plans.extract import extract_daily, extract_days, land_json
from requestlake.session import create_literal_df
from requestlake.sources import bodies, inspection, landing
from requestlake.sources.landing import BACKFILL, DAILY
from requestlake.sources.paged import TableSource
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
FILES_SCHEMA = "file_path string, body string"

MALFORMED_BODIES = [
    "",
    "null",
    '{"sr_number": "A"}',
    '[{"sr_number": "A"}, {"sr_nu',
    '[{"sr_number": "A"}] trailing',
    '[{"sr_number": "A"}]]',
    '[{"sr_number": "A"}], []',
    '[{"sr_number": "A"},]',
    '[{"sr_number": "A"}, null]',
    '[{"sr_number": "A"}, ""]',
    '[[{"sr_number": "A"}]]',
    "[{'sr_number': 'A'}]",
    '[{"ward": NaN}]',
    '[{"ward": 07}]',
    '[{"ward": 7.}]',
    '[{"other": "raw\ttab"}]',
    '[{"city": "raw\ttab"}]',
    '[{"city": "bad \\escape", "ward": "1"}]',
    '[{"ward": 1, 7: 1}]',
    '[{"sr_number": "A"}],null] junk',
    '[{"sr_number": "A"}], "": null} junk',
    '[{"sr_number": "A"}], "more": []',
]


def make_daily_files_df(spark, *contents):
    return create_literal_df(
        spark,
        [(f"requests_daily_{i}.json", body) for i, body in enumerate(contents)],
        FILES_SCHEMA,
    )


def test_malformed_body_yields_no_records(spark):
    files_df = make_daily_files_df(spark, *MALFORMED_BODIES)
    assert rows(bodies.explode_records(files_df), "sound", "index") == [
        (False, None)
    ] * len(MALFORMED_BODIES)
    assert set(values(bodies.with_record_count(files_df), "records")) == {None}


def test_parsed_values_preserve_json_text(spark):
    body = r"""[{"sr_number": "first", "sr_number": "é\n \"ward\": 1.50,", "Status": "x",
        "ward" : 7, "latitude": 38.3600, "longitude":-4.125E1, "city": true, "state": [1,"a"],
        "duplicate": "true", "legacy_record": 1}]"""
    (row,) = bodies.parse_records(
        make_daily_files_df(spark, body).select("body")
    ).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "sr_number": 'é\n "ward": 1.50,',
        "ward": "7",
        "latitude": "38.3600",
        "longitude": "-4.125E1",
        "city": "true",
        "state": '[1,"a"]',
        "duplicate": True,
    }


def test_preserves_number_formatting_in_nested_values_and_under_escaped_keys(spark):
    body = r'[{"street_address":{"ward":7,"x":[1.50,"2"]}, "l\u0061titude": 38.3600, "city": "~1"}]'
    parsed_df = bodies.parse_records(make_daily_files_df(spark, body))
    assert rows(parsed_df, "street_address", "latitude", "city") == [
        ('{"ward":7,"x":[1.50,"2"]}', "38.3600", "~1")
    ]


def test_nested_field_is_null_on_type_mismatch(spark):
    schema = StructType.fromDDL("n int, place struct<x: string>, tags array<string>")
    records = [
        {"n": 0, "place": {"x": "[1]", "y": 2}, "tags": ["{", None, 7, {"a": "[b"}]},
        {"n": 1, "place": '{"x": "in a string"}', "tags": '["in a string"]'},
        {"n": 2, "place": [], "tags": {}},
    ]
    parsed_df = bodies.parse_records(
        make_daily_files_df(spark, json.dumps(records)), schema
    )
    assert rows(parsed_df, *schema.names) == [
        (0, {"x": "[1]"}, ["{", None, "7", '{"a":"[b"}']),
        (1, None, None),
        (2, None, None),
    ]


def test_inferred_fields_can_share_names_with_helper_columns(lake):
    names = sorted(
        ["index", "sound", "record", "body", "elements", "file_path", "Ward", "ward"]
    )
    write_landing_file(
        lake, "requests_backfill_1.json", [{name: name for name in names}]
    )
    (row,) = lake.landing.read_json(BACKFILL, schema=None).collect()
    assert row.asDict() == {"_file_path": "requests_backfill_1.json"} | dict(
        zip(names, names)
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    body = '[{"ward": "7", "ward": 7, "x": {"ward": 1, "ward": 2}, "": 1e999, "city": LONG}]'
    body = body.replace("LONG", json.dumps('\\"' * 50_000))
    drift_df = inspection.schema_drift(make_daily_files_df(spark, body)).filter(
        "json_type != 'absent'"
    )
    assert rows(drift_df, "field", "json_type", "is_expected") == [
        ("", "number", False),
        ("city", "string", True),
        ("ward", "number", False),
        ("x", "object", False),
    ]


def test_validation_quarantines_malformed_files_unchanged(spark, lake):
    inspection.validate_files(
        make_daily_files_df(spark, "[{}]", "[]", " [{é", ""), lake.rejects
    )
    assert values(lake.rejects.read_table(inspection.BROKEN_FILES), "body") == [
        "",
        " [{é",
    ]


def test_empty_landing_zone_returns_no_rows(lake):
    assert lake.landing.read_landing().count() == 0


def test_schema_can_be_explicit_or_inferred(lake):
    records = [{"ward": 7, "urgent": True}, {"ward": "x", "a.b": None}]
    write_landing_file(lake, "requests_backfill_1.json", records)
    write_landing_file(
        lake, "requests_backfill_2.json", '[{"only_in_a_broken_file": 1}'
    )
    inferred_df = lake.landing.read_json(BACKFILL, schema=None).drop("file_path")
    assert inferred_df.dtypes == [
        ("a.b", "string"),
        ("urgent", "boolean"),
        ("ward", "string"),
    ]
    assert rows(inferred_df) == [(None, None, "x"), (None, True, "7")]
    explicit_schema_df = lake.landing.read_json(
        BACKFILL, StructType.fromDDL("ward int")
    )
    assert values(explicit_schema_df, "ward") == [None, 7]
    assert len(list_pending_files(lake)) == 2


def test_restore_rejects_path_traversal(spark, lake):
    with pytest.raises(Py4JJavaError, match="outside the landing folder"):
        lake.landing.restore(
            create_literal_df(spark, [("../escaped.json", "[]")], FILES_SCHEMA)
        )


@pytest.mark.parametrize(
    ("count", "pages"), [(0, []), (4, [4]), (5, [5]), (11, [1, 5, 5])]
)
def test_extract_writes_one_json_array_per_page(spark, lake, count, pages):
    records_df = frame(spark, [record(f"R{n}") for n in range(count)]).coalesce(1)
    assert rows(extract_daily(lake, TableSource(records_df, page_size=5), DAY)) == rows(
        records_df
    )
    files = local(lake.landing.folder).glob("requests_daily_2025-04-30.pages/part-*")
    assert sorted(len(json.loads(file.read_text())) for file in files) == pages
    assert len(list_pending_files(lake)) == min(count, 1)


def test_strings_round_trip_through_landing_zone(spark, lake):
    texts = [None, "", " ", "null", "a\r\nb \0", '"}],[{"ward": 1.0}', "é🚧\\" * 20_000]
    records_df = frame(
        spark, [record("A", street_address=text) for text in texts] + [{}]
    )
    assert rows(land_json(lake, records_df, DAILY, DAY)) == rows(records_df)
    assert rows(lake.landing.read_landing().drop("file_path", "extract_date")) == rows(
        records_df
    )


def test_rerun_replaces_daily_extract(spark, lake):
    for key in ("first", "second"):
        extract_daily(lake, TableSource(frame(spark, [record(key)])), DAY)
    assert rows(lake.landing.read_landing(), "extract_date", "sr_number") == [
        (DAY, "second")
    ]
    assert list_moved_files(lake, "superseded") == ["requests_daily_2025-04-30.pages"]
    assert (lake.root / "drafts").children("*") == []


def test_empty_rerun_leaves_no_pending_files(spark, lake):
    for records in ([record("first")], []):
        extract_daily(lake, TableSource(frame(spark, records)), DAY)
    assert (list_pending_files(lake), len(list_moved_files(lake, "superseded"))) == (
        [],
        1,
    )


def test_lookback_window_captures_late_arriving_changes(spark, lake):
    changes = {
        "too old": "2025-04-27T23:59:59",
        "late": "2025-04-28",
        "next": "2025-05-01",
    }
    records = [
        record(key, modified_at, created_date="2025-01-01")
        for key, modified_at in changes.items()
    ]
    extract_daily(
        lake,
        TableSource(frame(spark, [*records, record("new")])),
        DAY,
        look_back_days=2,
    )
    landed_df = lake.landing.read_landing()
    assert rows(landed_df, "extract_date", "sr_number") == [(DAY, "late"), (DAY, "new")]


def test_page_failure_lands_no_files_and_preserves_previous_extract(spark, lake):
    extract_daily(lake, TableSource(frame(spark, [record("earlier")])), DAY)
    records_df = lake.bronze.stage(
        "source", frame(spark, [record(f"R{n}") for n in range(9)])
    ).read()
    failing_df = records_df.withColumn(
        "city", expr("if(sr_number = 'R8', raise_error('down'), 'x')")
    )
    with pytest.raises(PySparkException):
        extract_daily(lake, TableSource(failing_df, page_size=1), DAY)
    assert values(lake.landing.read_landing()) == ["earlier"]


def test_record_is_extracted_for_each_day_it_changed(spark, lake):
    source = TableSource(
        frame(spark, [record("A", "2025-05-02"), record("B", "2025-05-09")])
    )
    extract_days(lake, source, DAY, date(2025, 5, 3))
    assert len(list_pending_files(lake)) == 2
    assert rows(lake.landing.read_landing(), "extract_date", "sr_number") == [
        (DAY, "A"),
        (DAY, "B"),
        (date(2025, 5, 2), "A"),
    ]


def test_restore_keeps_in_memory_size_close_to_file_size(spark, lake, monkeypatch):
    body = json.dumps(
        [record("A", city="\N{CITYSCAPE}" + "x" * 2**20)], ensure_ascii=False
    )
    original_for_each_file = landing.for_each_file
    sizes = []

    def for_each_file_spy(files, root, action):
        sizes.extend(files.rdd.map(lambda file: sys.getsizeof(file.body)).collect())
        original_for_each_file(files, root, action)

    monkeypatch.setattr(landing, "for_each_file", for_each_file_spy)
    lake.landing.restore(create_literal_df(spark, [("wide.json", body)], FILES_SCHEMA))
    assert (local(lake.landing.folder) / "wide.json").read_bytes() == body.encode()
    assert max(sizes) < 1.1 * len(body.encode())
