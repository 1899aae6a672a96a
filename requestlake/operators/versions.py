"""Version comparison and deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, struct
from pyspark.sql.types import StructField, StructType

from requestlake.schema import KEY, VERSION


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    version: Sequence[str] = (VERSION,),
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`. Null keys form one group.

    Null is the lowest version. Ties are broken by the highest values in the other columns, from
    left to right, so the result is independent of row order. Structs are compared field by field.
    `extra_aggs` are additional aggregates over each key's rows.

    Uses an aggregation rather than a ranking window, so each task emits only one row per key and
    streaming DataFrames are supported.
    """
    other_fields = [field for field in df.schema if field.name not in {*keys, *version}]
    tiebreakers = [
        column for field in other_fields for column in _comparison_columns(field)
    ]
    struct_cols = [
        field.name for field in other_fields if isinstance(field.dataType, StructType)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version, *tiebreakers, *struct_cols)).alias("_newest"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    columns = [name if name in keys else f"_newest.{name}" for name in df.columns]
    return latest.select(*columns, *extra_aggs)


def latest_row_agg(
    columns: Sequence[str], version: Sequence[str] = (VERSION,)
) -> Column:
    """Aggregate to a struct of the latest row's non-nested `columns`, as in `latest_per_key`."""
    return F.max(struct(*version, *(name for name in columns if name not in version)))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each non-null request number."""
    return latest_per_key(records.filter(isnotnull(KEY)))


def is_older(version: Column | str, other: Column | str) -> Column:
    """Check if `version` is lower than `other`, with null lowest. The result is never null."""
    return array(version) < array(other)


def _comparison_columns(field: StructField) -> list[Column]:
    column = col(field.name)
    if isinstance(field.dataType, StructType):
        return [
            column[name].alias(f"_{field.name}_{name}") for name in field.dataType.names
        ]
    return [column]
