"""Test reading files of any size. The malformed files are synthetic test data."""

import io
import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from requestlake.plans.bronze import load_bronze
from requestlake.plans.lake import REQUESTS
from requestlake.sources import files, inspection
from requestlake.sources.files import split_json_array
from requestlake.sources.landing import DAILY
from tests.support import (
    write_landing_file,
    local,
    record,
    rows,
    list_moved_files,
    values,
)
from tests.test_landing import MALFORMED_BODIES

VALUES = st.recursive(
    st.none() | st.integers() | st.text('],{"\\é', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("k"), children),
    max_leaves=3,
)


@given(
    st.lists(st.dictionaries(st.sampled_from("ab"), VALUES), max_size=30),
    st.sampled_from([None, 1]),
    st.integers(40, 200),
)
def test_split_json_array_preserves_records_and_order(records, indent, page_chars):
    stream = io.StringIO(" " * 70 + json.dumps(records, indent=indent) + "\n" * 70)
    assert [
        row for page in split_json_array(stream, page_chars) for row in json.loads(page)
    ] == records


@pytest.mark.parametrize("page_chars", [3, 20, 1_000])
def test_split_json_array_rejects_malformed_bodies(page_chars):
    for body in MALFORMED_BODIES:
        with pytest.raises(ValueError):
            list(split_json_array(io.StringIO(body), page_chars))


def test_split_json_array_memory_scales_with_page_size_not_file_size(tmp_path):
    file = tmp_path / "large.json"
    file.write_text(json.dumps([record("A")] * 50_000))
    tracemalloc.start()
    with file.open() as stream:
        page_count = sum(1 for _ in split_json_array(stream, 20_000))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page_count > 250 and peak_bytes < file.stat().st_size / 20


def test_multi_page_file_is_loaded_atomically(lake, monkeypatch):
    monkeypatch.setattr(files, "PAGE_BYTES", 500)
    keys = [f"R{n:02d}é" for n in range(60)]
    write_landing_file(
        lake,
        "requests_daily_1.json",
        json.dumps(list(map(record, keys)), ensure_ascii=False),
    )
    write_landing_file(
        lake, "requests_daily_2.json", json.dumps([record("cut off")] * 60)[:-1]
    )
    write_landing_file(lake, "requests_daily_3.json", "[" + " " * 2_000 + "]")
    (local(lake.landing.folder) / "requests_daily_4.json").write_bytes(
        b'[{"city": "\xff"}]'
    )
    assert lake.landing.files(DAILY).count() > 10
    validation_results = rows(
        inspection.validate_files(lake.landing.files(), lake.rejects),
        "verdict",
        "records",
    )
    assert validation_results == [("broken", None)] * 2 + [("empty", 0), ("ready", 60)]

    load_bronze(lake)
    assert values(lake.bronze.read_table(REQUESTS)) == keys
    assert list_moved_files(lake, "archive") == [
        "requests_daily_1.json",
        "requests_daily_3.json",
    ]


def read_in_one_task(folder):
    listing = pa.record_batch({"place": sorted(file.name for file in folder.iterdir())})
    for batch in files._read_listed_files([listing], folder.as_uri(), files.PAGE_BYTES):
        yield from batch["body"].to_pylist()


@pytest.mark.parametrize("count", [1, 300], ids=["one long file", "many short ones"])
def test_read_task_memory_is_bounded(tmp_path, count):
    body = json.dumps([record("A", city="x" * 4_000)] * (6_000 // count))
    for n in range(count):
        (tmp_path / f"{n}.json").write_text(body)
    next(read_in_one_task(tmp_path))
    tracemalloc.start()
    record_count = sum(len(json.loads(page)) for page in read_in_one_task(tmp_path))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record_count == 6_000 and peak_bytes < 6 * 2**20


def test_multi_megabyte_record_is_read_intact(tmp_path):
    records = [record("A"), record("B", city="é" * 10 * 2**20), record("C")]
    (tmp_path / "long.json").write_text(
        json.dumps(records, ensure_ascii=False), encoding="utf-8"
    )
    assert [
        row for page in read_in_one_task(tmp_path) for row in json.loads(page)
    ] == records
