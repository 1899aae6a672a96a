"""Row filters. Time filters accept both typed columns and raw source strings."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StringType

from requestlake.functions.dates import Period
from requestlake.functions.parsing import parse_timestamp
from requestlake.schema import CHANGE_FIELDS, UNKNOWN, VERSION

BACKFILL_DAYS = 90


def filter_by_period(
    df: DataFrame, period: Period, columns: Sequence[str] = CHANGE_FIELDS
) -> DataFrame:
    """Return rows where at least one of the timestamp `columns` falls within `period`."""
    if all(_is_string_column(df, column) for column in columns):
        df = df.filter(
            reduce(
                or_, (_string_period_prefilter(period, column) for column in columns)
            )
        )
    return df.filter(
        reduce(or_, (period.holds(_as_timestamp(df, column)) for column in columns))
    )


def filter_trailing_window(
    df: DataFrame,
    as_of: datetime,
    days: int = BACKFILL_DAYS,
    created_col: str = "created_date",
) -> DataFrame:
    """Return rows created at most `days` days before `as_of`, or at any time after it."""
    return filter_by_period(df, Period.trailing(as_of, days), [created_col])


def filter_changed_on(
    df: DataFrame, day: date, columns: Sequence[str] = CHANGE_FIELDS
) -> DataFrame:
    """Return rows created or last modified on `day`."""
    return filter_by_period(df, Period.of_days(day), columns)


def filter_created_on(
    df: DataFrame, day: date, created_col: str = "created_date"
) -> DataFrame:
    """Return rows created on `day`."""
    return filter_by_period(df, Period.of_days(day), [created_col])


def filter_updated_on(
    df: DataFrame,
    day: date,
    created_col: str = "created_date",
    modified_col: str = VERSION,
) -> DataFrame:
    """Return rows last modified on `day`, excluding those created that day."""
    period = Period.of_days(day)
    is_new = period.holds(_as_timestamp(df, created_col)).eqNullSafe(True)
    return filter_by_period(df, period, [modified_col]).filter(~is_new)


def filter_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where all of `columns` are non-null."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def exclude_sentinel(df: DataFrame, column: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Drop rows where `column` is null or equals `sentinel`."""
    return df.filter(col(column) != sentinel)


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _as_timestamp(df: DataFrame, column: str) -> Column:
    return parse_timestamp(column) if _is_string_column(df, column) else col(column)


def _string_period_prefilter(period: Period, column: str) -> Column:
    """Build a coarse predicate that lets Parquet skip row groups and avoids parsing most rows.

    It has no false negatives, since a parseable timestamp starts with either its date or a space.
    """
    raw_value = col(column)
    in_range = raw_value >= period.start.date().isoformat()
    if period.end is not None:
        in_range &= raw_value < (period.end.date() + timedelta(days=1)).isoformat()
    return in_range | raw_value.startswith(" ")
