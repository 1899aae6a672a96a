"""Parallel reads from a rate-limited web API whose records can change during the read.

Offset pagination skips a record whenever an earlier one stops matching the filter between two
requests. This module uses keyset pagination instead: each request asks for the records after the
last row id seen. For parallelism, row ids are split into ranges that cover the entire id space. A
record that matches the filter throughout the read is delivered exactly once, regardless of changes
to other records.
"""

import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from requestlake.errors import PageFetchError
from requestlake.functions.dates import Period
from requestlake.sources.files import refuse_constant
from requestlake.sources.paged import PAGE_COLUMNS, PAGE_SIZE, Extract

# The source's internal row id. Unlike the request number, it is unique and never null.
ROW_ID = ":id"

_RETRYABLE_STATUS_CODES = {200, 408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class PageRequest:
    """A request for up to `limit` records with a row id in (`after`, `through`], ordered by id."""

    extract: Extract
    limit: int
    after: str | None = None
    through: str | None = None
    offset: int = 0


@dataclass(frozen=True)
class PageResponse:
    status: int
    body: str
    retry_after: float = 0


class Client(Protocol):
    def fetch(self, request: PageRequest) -> PageResponse:
        """Send one request. This runs on executors, so the client must be picklable."""


@dataclass(frozen=True)
class HttpClient:
    """Client for a JSON API that accepts `$select`, `$where`, `$order`, `$limit` and `$offset`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def fetch(self, request: PageRequest) -> PageResponse:
        http_request = Request(self.address_of(request), headers=dict(self.headers))
        try:
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                return PageResponse(response.status, response.read().decode())
        except HTTPError as error:
            retry_after = error.headers.get("Retry-After", "")
            return PageResponse(
                error.code, "", float(retry_after) if retry_after.isdecimal() else 0
            )

    def address_of(self, request: PageRequest) -> str:
        extract, conditions = request.extract, []
        if extract.period is not None:
            filters = (
                _build_period_filter(name, extract.period)
                for name in extract.time_fields
            )
            conditions.append(" OR ".join(filters))
        if request.after is not None:
            conditions.append(f"{ROW_ID} > {_quote_literal(request.after)}")
        if request.through is not None:
            conditions.append(f"{ROW_ID} <= {_quote_literal(request.through)}")
        query = {
            "$select": f"{ROW_ID}, *",
            "$where": " AND ".join(f"({condition})" for condition in conditions),
            "$order": ROW_ID,
            "$limit": request.limit,
            "$offset": request.offset,
        }
        return f"{self.url}?{urlencode({name: value for name, value in query.items() if value})}"


@dataclass(frozen=True)
class RequestLimits:
    """Concurrency, rate limit and retry settings. The rate limit is shared by all readers."""

    readers: int = 8
    requests_per_second: float = 10
    attempts: int = 6
    first_backoff_seconds: float = 1


@dataclass(frozen=True)
class WebSource:
    """A paginated source backed by a `Client`. Executors fetch and buffer one page at a time."""

    spark: SparkSession
    client: Client
    page_size: int = PAGE_SIZE
    limits: RequestLimits = RequestLimits()

    def pages(self, extracts: Sequence[Extract]) -> DataFrame:
        client, limits = self.client, self.limits
        probe_reader = _Reader(client, limits, sharers=1)
        ranges = [
            request
            for extract in extracts
            for request in self._ranges(probe_reader, extract)
        ]
        num_readers = min(limits.readers, len(ranges))

        def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = _Reader(client, limits, sharers=num_readers)
            for request in (
                ranges[i] for batch in batches for i in batch["id"].to_pylist()
            ):
                for body in reader.pages_from(request):
                    yield pa.record_batch(
                        {"extract": [request.extract.name], "body": [body]}
                    )

        return self.spark.range(0, len(ranges), 1, num_readers).mapInArrow(
            fetch_pages, PAGE_COLUMNS
        )

    def _ranges(self, probe_reader: "_Reader", extract: Extract) -> list[PageRequest]:
        """Return the first request of each id range. Stale boundaries cause skew but no gaps."""
        max_rows = self.page_size
        while probe_reader.id_at(PageRequest(extract, 1, offset=max_rows)) is not None:
            max_rows *= 2
        stride = max(self.page_size, max_rows // self.limits.readers)
        ranges, lower_bound = [], None
        while True:
            upper_bound = probe_reader.id_at(
                PageRequest(extract, 1, lower_bound, offset=stride - 1)
            )
            ranges.append(
                PageRequest(extract, self.page_size, lower_bound, upper_bound)
            )
            if upper_bound is None:
                return ranges
            lower_bound = upper_bound


class _Reader:
    """A sequential page reader that stays within its share of the rate limit and retries errors."""

    def __init__(self, client: Client, limits: RequestLimits, sharers: int):
        self._client = client
        self._limits = limits
        self._interval = sharers / limits.requests_per_second
        self._next_turn = 0.0

    def pages_from(self, request: PageRequest) -> Iterator[str]:
        # A short page may not be the last: the source can cap pages below the requested limit.
        while True:
            body, last_id = self._fetch(request)
            if last_id is None:
                return
            yield body
            if last_id == request.through:
                return
            request = replace(request, after=last_id)

    def id_at(self, request: PageRequest) -> str | None:
        return self._fetch(request)[1]

    def _fetch(self, request: PageRequest) -> tuple[str, str | None]:
        """Return a validated response body and its last row id (None for an empty page)."""
        for attempt in range(self._limits.attempts):
            time.sleep(max(0.0, self._next_turn - time.monotonic()))
            self._next_turn = time.monotonic() + self._interval
            backoff = self._limits.first_backoff_seconds * 2**attempt
            try:
                response = self._client.fetch(request)
                if response.status not in _RETRYABLE_STATUS_CODES:
                    raise PageFetchError(
                        f"{request} was refused with status {response.status}"
                    )
                backoff = max(backoff, response.retry_after)
                return response.body, _last_id(response, request)
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
                self._next_turn = max(self._next_turn, time.monotonic() + backoff)
        raise PageFetchError(
            f"{request} failed {self._limits.attempts} times: {last_error}"
        ) from last_error


def _last_id(response: PageResponse, request: PageRequest) -> str | None:
    if response.status != 200:
        raise ValueError(f"status {response.status}")
    records = json.loads(response.body, parse_constant=refuse_constant)
    if not isinstance(records, list):
        raise ValueError("the body is not an array")
    if not all(isinstance(record, dict) and ROW_ID in record for record in records):
        raise ValueError(
            f"the body holds something other than records with an {ROW_ID}"
        )
    last_id = str(records[-1][ROW_ID]) if records else None
    if records and last_id == request.after:
        raise ValueError("the page doesn't get past the cursor")
    return last_id


def _build_period_filter(name: str, period: Period) -> str:
    bounds = {">=": period.start, "<": period.end}
    return " AND ".join(
        f"{name} {operator} {_quote_literal(bound.isoformat(timespec='milliseconds'))}"
        for operator, bound in bounds.items()
        if bound is not None
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
