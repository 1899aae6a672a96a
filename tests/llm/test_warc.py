import base64
import hashlib
import io
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from requestlake.llm import corpus, queries
from requestlake.llm.seekable_zstd import BundleReader
from requestlake.llm.warc import (
    BundleConfig,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from requestlake.llm.warc_records import format_record, parse_record
from tests.llm.support import pages, generate_text, with_clashing_columns
from tests.support import rows, values

NOW = datetime(2025, 5, 21, 8)
SMALL_BUNDLE_SHAPE = BundleConfig(frame_bytes=2_000, bundle_bytes=3_000)

# Synthetic payload and URL that attempt WARC header injection.
FORGED_HTML = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
FORGED_URL = "http://a.example/é %41\r\nPage-ID: 5"


def archived(spark, archive_dir, pages_df, **options):
    write_archive(pages_df, str(archive_dir), NOW, **options)
    return read_records(read_index(spark, str(archive_dir)), str(archive_dir))


def test_archive_round_trip_is_lossless(spark, tmp_path, as_if_large):
    page_rows = [
        (n, f"http://a.example/{n}", generate_text(n % 3 and n, 4)) for n in range(60)
    ]
    page_rows += [
        (60, FORGED_URL, FORGED_HTML),
        (61, "", "é🚧\0" * 500_000),
        (None, None, "x"),
    ]
    page_rows += [page_rows[1], (62, None, "")]
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        with_clashing_columns(pages(spark, page_rows), "payload", "content"),
        archive_dir,
        NOW,
        shape=SMALL_BUNDLE_SHAPE,
    )
    assert rows(read_pages(spark, archive_dir)) == rows(pages(spark, page_rows))


def test_duplicate_payloads_meeting_min_size_become_revisits_of_lowest_id(
    spark, tmp_path
):
    html_rows = [
        (7, "same"),
        (3, "same"),
        (None, "same"),
        (1, None),
        (2, ""),
        (4, "two"),
        (4, "two"),
    ]
    pages_df = pages(spark, [(page_id, None, html) for page_id, html in html_rows])
    columns = "page_id", "record_type", "refers_to", "payload_bytes"
    assert rows(archived(spark, tmp_path / "all", pages_df), *columns) == [
        (None, "revisit", 3, 4),
        (1, "response", None, 0),
        (2, "revisit", 1, 0),
        (3, "response", None, 4),
        *[(4, "response", None, 3)] * 2,
        (7, "revisit", 3, 4),
    ]
    thresholded_df = archived(spark, tmp_path / "larger", pages_df, min_revisit_bytes=4)
    assert values(thresholded_df.filter("record_type = 'revisit'"), "page_id") == [
        None,
        7,
    ]


def test_bundle_is_standard_zstd_with_independently_readable_frames(spark, tmp_path):
    pages_df = pages(
        spark, [(n, None, generate_text(n, 4)) for n in range(40)]
    ).coalesce(1)
    write_archive(pages_df, str(tmp_path), NOW, shape=SMALL_BUNDLE_SHAPE)
    index_df = read_index(spark, str(tmp_path))
    bundles = list((tmp_path / "bundles").iterdir())
    assert len(bundles) > 1 and index_df.filter("frame > 0 AND offset > 0").count() > 0
    for bundle in bundles:
        reader = BundleReader(io.BytesIO(bundle.read_bytes()))
        frames = [reader.frame(n) for n in range(len(reader))]
        decompressed = (
            zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()).readall()
        )
        assert decompressed == b"".join(frames)
        assert all(frame.startswith(b"WARC/1.1\r\n") for frame in frames)


def test_corrupt_frame_affects_only_its_own_records(spark, tmp_path):
    pages_df = pages(
        spark, [(n, None, generate_text(n, 40)) for n in range(2)]
    ).coalesce(1)
    write_archive(pages_df, str(tmp_path), NOW, shape=BundleConfig(frame_bytes=1))
    (bundle,) = (tmp_path / "bundles").iterdir()
    content = bytearray(bundle.read_bytes())
    content[200] ^= 1
    bundle.write_bytes(content)

    index_df = read_index(spark, str(tmp_path))
    intact_record_id = index_df.filter("page_id = 1").first().record_id
    (record,) = read_records(
        index_df.filter(index_df.record_id == intact_record_id), str(tmp_path)
    ).collect()
    assert bytes(record.payload).decode() == generate_text(1, 40)
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_parse_record_rejects_digest_or_length_mismatch():
    _, record = format_record(
        1, "http://a.example/", b"payload", None, "2025-05-21T08:00:00Z"
    )
    for corrupt_record in (
        record.replace(b"payload\r", b"paylord\r"),
        record[:-1],
        record + b"x",
    ):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert rows(archived(spark, tmp_path, pages(spark, []))) == []
    with pytest.raises(AnalysisException):
        write_archive(pages(spark, [(1, None, "x")]), str(tmp_path), NOW)


def test_query_reports_size_and_digest_of_every_payload(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    payloads = [
        (page_id, html.encode())
        for page_id, _, html in rows(corpus.pages(spark, data_dir))
    ]
    result_df = queries.archived_pages(spark, data_dir)
    assert rows(result_df, "page_id", "payload_bytes", "payload_digest") == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads
    ]
