"""Collapse timelines into runs and sessions without sorting a whole timeline in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from requestlake.functions.dates import MICROS_PER_HOUR, epoch_micros

_SLICE_MICROS = MICROS_PER_HOUR // 6


def compute_value_runs(
    timeline: DataFrame, key: str, time_col: str, value_col: str, whole: bool = False
) -> DataFrame:
    """Return one row per run of consecutive equal values (including null) for each key.

    Rows must be unique by key and timestamp. The result has the key, the value, `valid_from`, the
    row count as `versions`, and the next run's start and value as `valid_to` and `next_value`.

    Runs are first computed within ten-minute slices. Only a slice's first and last runs can cross
    its boundaries, so only those are merged across slices. For timelines known to be short, set
    `whole` to treat each as a single slice and skip the merge.
    """
    sliced = timeline.select(
        key,
        value_col,
        col(time_col).alias("valid_from"),
        (lit(0) if whole else _slice_start(time_col, _SLICE_MICROS)).alias("slice"),
    )
    slice_runs = _runs_within_slices(sliced, key, value_col)
    columns = [key, value_col, "valid_from", "valid_to", "next_value", "versions"]
    if whole:
        return slice_runs.select(*columns)
    is_interior = expr("place > 1 AND valid_to IS NOT NULL")
    merged = _merge_runs_across_slices(slice_runs.filter(~is_interior), key, value_col)
    return (
        slice_runs.filter(is_interior).select(*columns).union(merged.select(*columns))
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_hours: int,
    **counts: Column
) -> DataFrame:
    """Group each key's events into sessions separated by more than `gap_hours` of inactivity.

    The result has the keys, `first_time`, `last_time`, and the number of events matching each
    condition in `counts`.

    Events in the same `gap_hours` slice always share a session, so they are pre-aggregated before
    the shuffle. This leaves one row per key and slice to sort, regardless of the event count.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    slices = events.groupBy(*keys, _slice_start(time_col, gap_micros)).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    window = Window.partitionBy(*keys).orderBy("first_time")
    idle_micros = epoch_micros("first_time") - lag(epoch_micros("last_time")).over(
        window
    )
    numbered = slices.withColumn(
        "session", count_if(idle_micros > gap_micros).over(window)
    )
    merged = numbered.groupBy(*keys, "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in counts),
    )
    return merged.drop("session")


def _slice_start(time_col: str, slice_micros: int) -> Column:
    time_micros = epoch_micros(time_col)
    return time_micros - pmod(time_micros, lit(slice_micros))


def _runs_within_slices(sliced: DataFrame, key: str, value_col: str) -> DataFrame:
    unordered_window = Window.partitionBy(key, "slice")
    window = unordered_window.orderBy("valid_from")
    numbered = sliced.withColumns(
        {
            "place": row_number().over(window),
            "repeats": equal_null(value_col, lag(value_col).over(window)),
            "past_end": count("*").over(unordered_window) + 1,
        }
    )
    return numbered.filter("place = 1 OR NOT repeats").withColumns(
        {
            "valid_to": lead("valid_from").over(window),
            "next_value": lead(value_col).over(window),
            "versions": coalesce(lead("place").over(window), "past_end") - col("place"),
        }
    )


def _merge_runs_across_slices(runs: DataFrame, key: str, value_col: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("valid_from")
    next_run = struct(
        lead("valid_from").over(window).alias("valid_to"),
        lead(value_col).over(window).alias("next_value"),
    )
    run_end = when(isnull("valid_to"), next_run).otherwise(
        struct("valid_to", "next_value")
    )
    is_same_run = (col("place") == 1) & equal_null(
        value_col, lag(value_col).over(window)
    )
    numbered = runs.withColumns(
        {"ending": run_end, "run": count_if(~is_same_run).over(window)}
    )
    merged = numbered.groupBy(key, "run", value_col).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("ending", "valid_from").alias("ending"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("*", "ending.*")
