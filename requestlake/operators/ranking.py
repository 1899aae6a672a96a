"""Grouped counts, percentages of totals and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from requestlake.functions.ratios import bar_length, percentage


def count_by(
    df: DataFrame, *group_cols: Column | str, name: str = "request_count"
) -> DataFrame:
    """Count the rows in each group. Nulls form their own group."""
    return df.groupBy(*group_cols).agg(count("*").alias(name))


def share_of_total(
    totals: DataFrame,
    value_col: str,
    name: str = "pct_of_total",
    within: Sequence[str] = (),
    scale: int = 2,
) -> DataFrame:
    """Add each aggregated row's percentage of the grand total, or of its `within` group's total.

    Percentages are rounded independently, so they may not sum to 100.
    """
    if within:
        denominator = F.sum(value_col).over(Window.partitionBy(*within))
    else:
        denominator = totals.agg(F.sum(value_col)).scalar()
    share = percentage(col(value_col), col("_whole"), scale)
    return (
        totals.withColumn("_whole", denominator).withColumn(name, share).drop("_whole")
    )


def descending_order(value_col: Column | str, label_col: str) -> list[Column]:
    """Return a deterministic report order: value descending, then label ascending, nulls last."""
    return [desc(value_col), asc_nulls_last(label_col)]


def sort_with_position(totals: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Sort aggregated rows for display, adding a 1-based `position` to retain order when stored."""
    position = row_number().over(
        Window.orderBy(*descending_order(value_col, label_col))
    )
    return totals.withColumn("position", position).orderBy("position")


def top_k(
    totals: DataFrame,
    value_col: str,
    label_col: str,
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based `rank` that has no ties.

    Spark also applies the limit before the shuffle, so large groups are cheap to rank.
    """
    window = Window.partitionBy(*within).orderBy(
        *descending_order(value_col, label_col)
    )
    return totals.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def rank_with_scale(
    totals: DataFrame,
    value_col: str,
    label_col: str,
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the `top_k` rows with `pct_of_max`, each value's percentage of its group's maximum."""
    max_value = F.max(value_col).over(Window.partitionBy(*within))
    top_df = top_k(totals, value_col, label_col, k, within)
    return top_df.withColumn("pct_of_max", bar_length(col(value_col), max_value))
