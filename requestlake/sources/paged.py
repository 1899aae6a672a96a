"""Extract definitions, the paginated source interface and a table-backed implementation."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from operator import or_
from typing import Protocol, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, to_json, when

from requestlake.functions.dates import Period
from requestlake.functions.parsing import parse_timestamp
from requestlake.operators.filters import filter_by_period
from requestlake.schema import CHANGE_FIELDS
from requestlake.sources.landing import BACKFILL, DAILY, extract_name

PAGE_SIZE = 5_000
PAGE_COLUMNS = "extract string, body string"


@dataclass(frozen=True)
class Extract:
    """A named extract of records with any of `time_fields` in `period`, or all if it is None."""

    name: str
    period: Period | None = None
    time_fields: tuple[str, ...] = ()

    @classmethod
    def everything(cls, kind: str, day: date) -> Self:
        """Define a full extract, including records without a parseable timestamp."""
        return cls(extract_name(kind, day))

    @classmethod
    def daily(cls, day: date, look_back_days: int = 0) -> Self:
        """Select records created or last modified on `day`, or up to `look_back_days` before it."""
        if look_back_days < 0:
            raise ValueError("look_back_days must not be negative")
        period = Period.of_days(day - timedelta(days=look_back_days), day)
        return cls(extract_name(DAILY, day), period, CHANGE_FIELDS)

    @classmethod
    def backfill(cls, as_of: datetime, days: int) -> Self:
        """Select records created since `days` days before `as_of`."""
        name = extract_name(BACKFILL, as_of.date())
        return cls(name, Period.trailing(as_of, days), ("created_date",))


class PagedSource(Protocol):
    def pages(self, extracts: Sequence[Extract]) -> DataFrame:
        """Return one row per non-empty page, with its `extract` name and a JSON array as `body`.

        A page that can't be fetched must fail the job rather than be skipped.
        """


@dataclass(frozen=True)
class TableSource:
    """A source that Spark can scan directly, such as a bulk export or a replica of the portal."""

    records: DataFrame
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("page_size must be at least 1")

    def pages(self, extracts: Sequence[Extract]) -> DataFrame:
        """Build the pages for all `extracts` from one filtered scan, without a shuffle."""
        time_fields = sorted(
            {name for extract in extracts for name in extract.time_fields}
        )
        periods = [extract.period for extract in extracts]
        records = (
            self.records
            if None in periods
            else filter_by_period(self.records, _enclosing_period(periods), time_fields)
        )
        with_timestamps = records.select(
            to_json(struct("*")).alias("record"),
            *(parse_timestamp(name).alias(name) for name in time_fields),
        )
        extract_names = array(
            *(
                when(_build_extract_filter(extract), extract.name)
                for extract in extracts
            )
        )
        extract_records = with_timestamps.select(
            explode(extract_names).alias("extract"), "record"
        )
        paginate = partial(_paginate_records, page_size=self.page_size)
        return extract_records.filter("extract IS NOT NULL").mapInArrow(
            paginate, PAGE_COLUMNS
        )


def _enclosing_period(periods: Sequence[Period]) -> Period:
    ends = [period.end for period in periods]
    return Period(
        min(period.start for period in periods), None if None in ends else max(ends)
    )


def _build_extract_filter(extract: Extract) -> Column:
    if extract.period is None:
        return lit(True)
    return reduce(
        or_, (extract.period.holds(col(name)) for name in extract.time_fields)
    )


def _paginate_records(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Group JSON records into arrays, buffering at most one partial page per extract."""
    buffers: dict[str, pa.Array] = {}

    def build_page(name: str, records: pa.Array) -> pa.RecordBatch:
        joined_records = pc.binary_join(
            pa.ListArray.from_arrays([0, len(records)], records), ","
        )
        body = pc.binary_join_element_wise("[", joined_records, "]", "")
        return pa.record_batch({"extract": [name], "body": body})

    for batch in batches:
        for name in pc.unique(batch["extract"]).to_pylist():
            new_records = (
                batch["record"]
                .filter(pc.equal(batch["extract"], name))
                .cast(pa.string())
            )
            records = pa.concat_arrays(
                [buffers.get(name, new_records[:0]), new_records]
            )
            while len(records) >= page_size:
                yield build_page(name, records[:page_size])
                records = records[page_size:]
            buffers[name] = records
    yield from (
        build_page(name, records) for name, records in buffers.items() if len(records)
    )
