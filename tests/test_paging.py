"""Tests for paginated reads. The portal, its URL and its failures are simulated."""

import io
import json
import sys
import time
from datetime import date, datetime
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from requestlake.errors import PageFetchError
from requestlake.plans.extract import extract_daily
from requestlake.session import create_literal_df
from requestlake.sources import answer_log, web
from requestlake.sources.paged import Extract
from requestlake.sources.web import (
    ROW_ID,
    PageResponse,
    HttpClient,
    RequestLimits,
    PageRequest,
    WebSource,
)
from tests.support import rows, values, list_pending_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = date(2025, 4, 30)
URL = "https://portal.example/requests.json"
FAST_LIMITS = RequestLimits(
    readers=3, requests_per_second=10_000, attempts=4, first_backoff_seconds=0
)


def keys(count):
    return [f"R{n:03d}" for n in range(count)]


class FakePortal:
    def __init__(self, count):
        self.ids = keys(count)
        self.calls = 0

    def fetch(self, request):
        self.calls += 1
        ids = [
            i for i in self.ids if (request.after or "") < i <= (request.through or "~")
        ]
        page = ids[request.offset :][: request.limit]
        records = [{ROW_ID: i, "sr_number": i, "city": time.time()} for i in page]
        return PageResponse(200, json.dumps(records))


class UnreliablePortal(FakePortal):
    def fetch(self, request):
        response = super().fetch(request)
        if self.calls % 8 == 1:
            raise TimeoutError
        failures = {
            2: PageResponse(429, "[]", retry_after=0.001),
            3: PageResponse(200, response.body[:-1]),
            5: PageResponse(503, "<html>"),
            6: PageResponse(200, '{"error": true}'),
            7: PageResponse(200, '["code"]'),
        }
        return failures.get(self.calls % 8, response)


class ChangingPortal(FakePortal):
    """Deletes the last record of each page it returns, which shifts all later offsets."""

    def fetch(self, request):
        response = super().fetch(request)
        if request.limit > 1 and (records := json.loads(response.body)):
            self.ids.remove(records[-1][ROW_ID])
        return response


class CappedPageSizePortal(FakePortal):
    def fetch(self, request):
        return PageResponse(
            200, json.dumps(json.loads(super().fetch(request).body)[:2])
        )


class FailingPagePortal(FakePortal):
    def fetch(self, request):
        response = super().fetch(request)
        return (
            PageResponse(503, "")
            if request.limit > 1 and "R007" in response.body
            else response
        )


class AccessDeniedPortal(FakePortal):
    def fetch(self, request):
        return PageResponse(403, super().fetch(request).body)


def read(lake, portal, limits=FAST_LIMITS):
    return extract_daily(
        lake, WebSource(lake.spark, portal, page_size=5, limits=limits), DAY
    )


@pytest.mark.parametrize("count", [0, 4, 5, 6, 10, 103])
def test_extracts_each_record_exactly_once(lake, count):
    assert values(read(lake, FakePortal(count))) == keys(count)


@pytest.mark.parametrize(
    "portal", [UnreliablePortal, ChangingPortal, CappedPageSizePortal]
)
def test_unreliable_source_causes_no_missing_or_duplicate_records(lake, portal):
    assert values(read(lake, portal(57))) == keys(57)


def test_extract_fails_when_page_exhausts_retries(lake):
    with pytest.raises(PythonException, match="failed 4 times: status 503"):
        read(lake, FailingPagePortal(30))
    assert list_pending_files(lake) == []


def test_access_denied_is_not_retried(lake):
    portal = AccessDeniedPortal(3)
    with pytest.raises(PageFetchError, match="403"):
        read(lake, portal)
    assert portal.calls == 1


def test_readers_share_rate_limit(lake):
    extracted_df = read(
        lake, FakePortal(80), RequestLimits(readers=4, requests_per_second=20)
    )
    fetch_times = [float(text) for text in values(extracted_df, "city")]
    page_count, initial_burst = 16, 4
    assert (
        max(fetch_times) - min(fetch_times) >= 0.95 * (page_count - initial_burst) / 20
    )


def test_http_requests_include_filter_and_cursor():
    def get_query_params(request):
        return dict(parse_qsl(urlsplit(HttpClient(URL).address_of(request)).query))

    daily_params = get_query_params(
        PageRequest(Extract.daily(DAY), 500, after="o'clock", through="z")
    )
    assert (daily_params["$order"], daily_params["$limit"]) == (":id", "500")
    assert daily_params["$where"] == (
        "(created_date >= '2025-04-30T00:00:00.000' AND created_date < '2025-05-01T00:00:00.000'"
        " OR last_modified_date >= '2025-04-30T00:00:00.000'"
        " AND last_modified_date < '2025-05-01T00:00:00.000')"
        " AND (:id > 'o''clock') AND (:id <= 'z')"
    )
    backfill_params = get_query_params(
        PageRequest(Extract.backfill(datetime(2025, 5, 21, 8), 90), 1, offset=7)
    )
    assert backfill_params["$where"] == "(created_date >= '2025-02-20T08:00:00.000')"
    assert backfill_params["$offset"] == "7"
    assert "$where" not in get_query_params(
        PageRequest(Extract.everything("backfill", DAY), 1)
    )


def test_http_responses_include_status_and_retry_after(monkeypatch):
    def urlopen_rate_limited(request, timeout):
        headers = Message()
        headers["Retry-After"] = "30"
        raise HTTPError(request.full_url, 429, "busy", headers, io.BytesIO())

    def urlopen_success(request, timeout):
        response = io.BytesIO('["é"]'.encode())
        response.status = 200
        return response

    for opener, expected in [
        (urlopen_rate_limited, PageResponse(429, "", 30)),
        (urlopen_success, PageResponse(200, '["é"]')),
    ]:
        monkeypatch.setattr(web, "urlopen", opener)
        assert HttpClient(URL).fetch(PageRequest(Extract.daily(DAY), 5)) == expected


def test_read_paged_returns_complete_pulls_and_rejects_incomplete_ones(spark, lake):
    complete_pulls = {
        1: [(0, 2), (2, 1)],
        2: [(0, 2), (2, 0), (8, 2)],
        3: [(0, 1), (0, 3), (3, 1)],
        4: [(0, 0)],
    }
    incomplete_pulls = {
        5: [(0, 2), (2, 2)],
        6: [(0, 2), (4, 1)],
        7: [(2, 1)],
        8: [(0, 3), (2, 2), (3, 2), (4, 1)],
        9: [(-2, 2), (0, 1)],
    }
    log_entries = [
        (pull_id, offset, 2, 200, json.dumps([{}] * size))
        for pull_id, pages in (complete_pulls | incomplete_pulls).items()
        for offset, size in pages
    ]
    schema = "response_id long, pull_id long, page_offset long, page_limit int, http_status int"
    responses_df = create_literal_df(
        spark,
        [(n, *entry) for n, entry in enumerate(log_entries)],
        f"{schema}, body string",
    )
    assert rows(
        answer_log.read_paged(responses_df, lake.rejects), "pull_id", "position"
    ) == [
        (pull_id, position)
        for pull_id, size in {1: 3, 2: 2, 3: 4}.items()
        for position in range(size)
    ]
    rejected_df = lake.rejects.read_table(answer_log.INCOMPLETE_PULLS)
    assert values(rejected_df, "pull_id") == list(incomplete_pulls)
