"""Parse source strings into typed values.

Spark's casts are more permissive than the source format: they accept zone offsets, bare years,
`NaN` and hexadecimal numbers. Strings are therefore validated against a regex before casting.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    rlike,
    trim,
    when,
)

from requestlake.schema import UNKNOWN

_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse `yyyy-MM-dd`, optionally with `T` or a space and `HH:mm:ss[.f]`, as `timestamp_ntz`.

    Leading and trailing spaces are ignored. Other formats and invalid dates return null, or fail
    the job if `strict` is set.
    """
    parsed = _cast_matching(text, _TIMESTAMP_PATTERN, "timestamp_ntz")
    return _raise_if_unparsed(parsed, text, "time") if strict else parsed


def parse_double(text: Column | str, strict: bool = False) -> Column:
    """Parse a finite decimal number. Other input returns null, or fails the job if `strict`."""
    number = trim(text).try_cast("double")
    parsed = when(
        rlike(text, lit(_NUMBER_PATTERN)) & (F.abs(number) < math.inf), number
    )
    return _raise_if_unparsed(parsed, text, "number") if strict else parsed


def parse_flag(text: Column | str) -> Column:
    """Parse exactly `true` or `false` as a boolean. Any other input returns null."""
    return _cast_matching(text, r"^(true|false)\z", "boolean")


def fill_unknown(column: str, sentinel: str = UNKNOWN) -> Column:
    """Cast a code to string and fill nulls with `sentinel`. Empty strings are left unchanged."""
    return coalesce(col(column).cast("string"), lit(sentinel))


def any_missing(*columns: Column | str) -> Column:
    """Return whether any of the columns is null. The result is never null."""
    return reduce(or_, map(isnull, columns))


def _cast_matching(text: Column | str, pattern: str, type_name: str) -> Column:
    return when(rlike(text, lit(pattern)), trim(text)).try_cast(type_name)


def _raise_if_unparsed(parsed: Column, text: Column | str, type_label: str) -> Column:
    parse_error = raise_error(format_string(f"unreadable {type_label}: '%s'", text))
    return coalesce(parsed, when(isnotnull(text), parse_error))
