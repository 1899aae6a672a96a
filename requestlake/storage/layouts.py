"""Layouts for the large tables: open requests in one partition, closed ones by closing month.

Nearly all changes affect open or recently closed requests. A daily batch therefore leaves older
partitions untouched, and its cost does not grow with the lake's history. Partitioning by creation
month would not achieve this, because every month contains some requests that are still open.
"""

from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, month, year, zeroifnull
from pyspark.sql.types import DateType, StructField, StructType

from requestlake.functions.dates import day_of
from requestlake.functions.parsing import parse_timestamp
from requestlake.schema import CHANGE_FIELDS, VERSION, extend_schema
from requestlake.storage.tables import Layout, Table

_DAY_COLUMNS = {time_col: f"day_of_{time_col}" for time_col in CHANGE_FIELDS}
_NULL_DATE_SENTINEL = date(1900, 1, 1)


def month_number(timestamp: Column | str) -> Column:
    """Return a timestamp's year and month as an integer such as 202504, or 0 for null."""
    return zeroifnull(year(timestamp) * 100 + month(timestamp))


BRONZE_LAYOUT = Layout(lambda: month_number(parse_timestamp("closed_date")))

# Parquet page skipping doesn't work on timestamps without a time zone, so the files also store the
# change timestamps as dates. Sorting by modification time then clusters a day's changes into a few
# pages of a few files.
SILVER_LAYOUT = Layout(
    lambda: month_number("closed_date"),
    order=(VERSION,),
    extras=lambda: {
        day_col: coalesce(day_of(time_col), lit(_NULL_DATE_SENTINEL))
        for time_col, day_col in _DAY_COLUMNS.items()
    },
)

# Map points are partitioned like their requests, but don't store `closed_date`.
POINTS_LAYOUT = Layout(SILVER_LAYOUT.partition, unstored=("closed_date",))


def prefilter_changed_on(silver: Table, day: date) -> DataFrame:
    """Return silver rows changed on `day`, plus all rows written without the silver layout."""
    day_schema = StructType(
        [StructField(name, DateType()) for name in _DAY_COLUMNS.values()]
    )
    stored_df = replace(silver, schema=extend_schema(silver.schema, day_schema)).read()
    conditions = [(col(name) == day) | isnull(name) for name in day_schema.names]
    return stored_df.filter(reduce(or_, conditions)).drop(*day_schema.names)
