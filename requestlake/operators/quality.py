"""Data quality metrics and validation checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    isnull,
    length,
    lit,
    map_from_arrays,
    when,
)

from requestlake.errors import DuplicateKeysError, EmptyBatchError
from requestlake.operators.ranking import count_by
from requestlake.schema import KEY
from requestlake.session import create_literal_df

# Batch profile metrics that trigger a warning, mapped to the message text that follows the count.
FINDING_MESSAGES = {
    "null_sr_number": "records have a null sr_number",
    "null_created_date": "records have a null created_date",
    "duplicate_count": "duplicate sr_number(s) found in source file",
}


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the table's `row_count`."""
    return count_by(df, name="row_count")


def key_uniqueness(df: DataFrame, key: str = KEY) -> DataFrame:
    """Return one row of `total_rows` and `distinct_ids`, which differ on null or duplicate keys."""
    return df.agg(
        count("*").alias("total_rows"), count_distinct(key).alias("distinct_ids")
    )


def require_unique(df: DataFrame, key: str = KEY) -> int:
    """Return the row count, or raise `DuplicateKeysError` if any key is null or duplicated."""
    total_rows, distinct_ids = key_uniqueness(df, key).first()
    if total_rows != distinct_ids:
        raise DuplicateKeysError(total_rows, distinct_ids)
    return total_rows


def batch_profile(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count records, nulls and duplicates in a batch, or in each batch identified by `per`.

    `duplicate_count` is total rows minus distinct keys, so it includes rows with a null key.
    """
    return records.groupBy(*per).agg(
        count("*").alias("total_records"),
        count_if(isnull(KEY)).alias("null_sr_number"),
        count_if(isnull("created_date")).alias("null_created_date"),
        (count("*") - count_distinct(KEY)).alias("duplicate_count"),
    )


def quality_findings(profile: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one warning for each non-zero null or duplicate count in a batch profile."""
    metrics = profile.unpivot(list(per), list(FINDING_MESSAGES), "finding", "records")
    message_map = map_from_arrays(
        lit(list(FINDING_MESSAGES)), lit(list(FINDING_MESSAGES.values()))
    )
    message = format_string("%d %s", "records", message_map[col("finding")])
    return metrics.filter("records > 0").withColumn("message", message)


def require_nonempty(profile: DataFrame) -> DataFrame:
    """Return the batch profile unchanged, or raise `EmptyBatchError` if it reports no records."""
    if profile.filter("total_records > 0").isEmpty():
        raise EmptyBatchError("the batch holds no records")
    return profile


def column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts and maximum string length.

    The table is scanned once. Values are partially aggregated before the shuffle, so the many
    low-cardinality columns add very little shuffle data.
    """
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns)
    )
    value_counts = count_by(
        string_df.unpivot([], df.columns, "field", "value"), "field", "value", name="n"
    )
    # Add placeholder rows so that every column is reported even if the table is empty.
    placeholders = [(name, None, 0) for name in df.columns]
    value_counts = value_counts.union(
        create_literal_df(
            df.sparkSession, placeholders, "field string, value string, n bigint"
        )
    )
    is_string = col("field").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return value_counts.groupBy("field").agg(
        F.sum("n").alias("total_rows"),
        expr("sum(if(value IS NULL, n, 0))").alias("null_rows"),
        expr("sum(if(trim(value) = '', n, 0))").alias("blank_rows"),
        count("value").alias("distinct_values"),
        F.max(when(is_string, length("value"))).alias("max_length"),
    )
