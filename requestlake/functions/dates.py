"""Date arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and Python `datetime` literals all convert through the session time
zone, which shifts times that fall into a daylight-saving gap. These helpers avoid them.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    struct,
    to_date,
)

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Period:
    """A half-open time interval [`start`, `end`), with no upper bound if `end` is None."""

    start: datetime
    end: datetime | None = None

    @classmethod
    def of_days(cls, first_day: date, last_day: date | None = None) -> Self:
        """Return a period covering one full day, or `first_day` through `last_day` inclusive."""
        next_day = (last_day or first_day) + timedelta(days=1)
        return cls(
            datetime.combine(first_day, time.min), datetime.combine(next_day, time.min)
        )

    @classmethod
    def trailing(cls, as_of: datetime, days: int) -> Self:
        """Return an open-ended period starting `days` days before `as_of`, truncated to seconds."""
        return cls(as_of.replace(microsecond=0) - timedelta(days=days))

    def holds(self, ts: Column) -> Column:
        """Return whether a timestamp falls within the period, or null if the timestamp is null."""
        start_cond = ts >= timestamp_literal(self.start)
        return (
            start_cond
            if self.end is None
            else start_cond & (ts < timestamp_literal(self.end))
        )


def previous_day(as_of: datetime) -> date:
    """Return the day before `as_of`, which is the date processed by a run started at that time."""
    return as_of.date() - timedelta(days=1)


def previous_day_bounds(as_of: Column | str) -> Column:
    """Return a struct with the `start` and exclusive `end` of the day before each timestamp."""
    as_of_date = day_of(as_of)
    return struct(
        date_sub(as_of_date, 1).cast("timestamp_ntz").alias("start"),
        as_of_date.cast("timestamp_ntz").alias("end"),
    )


def timestamp_literal(ts: datetime) -> Column:
    """Return the wall-clock time of `ts` as a literal, ignoring Python and session time zones."""
    return expr(f"TIMESTAMP_NTZ '{ts.replace(tzinfo=None).isoformat()}'")


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp, without time zone conversion."""
    return to_date(ts)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(ts).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(ts))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the difference in calendar days: 23:59 to 00:01 is 1, and 00:01 to 23:59 is 0."""
    return datediff(end, start)


def days_to_close() -> Column:
    """Return a silver request's days to close: null if open, negative if closed before creation."""
    return days_between("closed_date", "created_date")


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours."""
    elapsed = col(column) - timestamp_literal(datetime(1970, 1, 1))
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")
