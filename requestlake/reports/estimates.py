"""Approximate reports using fixed-size sketches, where exact results would need a full shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trim,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from requestlake.functions.dates import MICROS_PER_HOUR, day_of, epoch_micros
from requestlake.functions.text import normalize_text
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by
from requestlake.reports.backlog import PERCENTILES
from requestlake.schema import KEY

# A HyperLogLog sketch of this precision takes at most 32 KB, and has a standard error of 0.6%.
_SKETCH_PRECISION = 15

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def approx_batch_profile(archive: DataFrame) -> DataFrame:
    """Return each batch's exact row count and approximate daily and cumulative distinct keys."""
    daily_sketches = archive.groupBy("extract_date").agg(
        count("*").alias("total_records"), _hll_sketch(col(KEY)).alias("keys")
    )
    # An unpartitioned window is safe here because there is only one sketch per day.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("extract_date"))
    return daily_sketches.select(
        "extract_date",
        "total_records",
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
    )


def address_sketches(silver: DataFrame) -> DataFrame:
    """Count requests with an address and build a storable address sketch per ward and month."""
    month = trunc(day_of("created_date"), "month").alias("request_month")
    return (
        silver.filter(trim("street_address") != "")
        .groupBy("ward", month)
        .agg(
            count("*").alias("request_count"),
            _hll_sketch(normalize_text("street_address")).alias("addresses"),
        )
    )


def approx_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per ward and month, per ward, and overall.

    Distinct counts are not additive, but sketches are mergeable, so the totals only need the
    stored `address_sketches`. A null month or ward marks a total row.
    """
    measures = (
        zeroifnull(F.sum("request_count")).alias("request_count"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
    )
    groups = sketches.groupingSets(
        [["ward", "request_month"], ["ward"]], "ward", "request_month"
    )
    # Unlike a rollup, a global aggregate returns a grand total row even for empty input.
    return groups.agg(*measures).unionByName(
        sketches.agg(*measures), allowMissingColumns=True
    )


def approx_close_time_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of hours to close per ward and type."""
    hours = (
        epoch_micros("closed_date") - epoch_micros("created_date")
    ) / MICROS_PER_HOUR
    quantiles = percentile_approx(hours, [p / 100 for p in PERCENTILES], _RANK_ACCURACY)
    return (
        filter_non_null(silver, ["closed_date"])
        .groupBy("ward", "sr_type")
        .agg(
            count("*").alias("closed_requests"),
            *(quantiles[i].alias(f"p{p}_hours") for i, p in enumerate(PERCENTILES)),
        )
    )


def approx_heavy_keys(
    records: DataFrame,
    fields: tuple[str, ...] = (KEY, "street_address"),
    min_percent: int = 1,
) -> DataFrame:
    """Return the values of `fields` found in at least `min_percent` of rows, with their counts.

    The first pass finds heavy-hitter candidates with a frequent-items summary, which has no false
    negatives. The second counts only those candidates to remove false positives. Neither pass
    shuffles the other values.
    """
    summary = records.freqItems(list(fields), support=min_percent / 200).toDF(*fields)
    candidates = summary.unpivot([], list(fields), "field", "suspects").select(
        "field", explode("suspects").alias("value")
    )
    values = records.unpivot([], list(fields), "field", "value")
    # Safe to broadcast: at most 200 / min_percent values per field, regardless of table size.
    lookup = broadcast(candidates.withColumn("suspect", col("value")))
    # Non-candidates fall into one null group, so each field's counts sum to the total row count.
    counts = count_by(
        values.join(lookup, ["field", "value"], "left"), "field", "suspect", name="n"
    )
    with_totals = counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("field"))
    )
    heavy_hitters = with_totals.filter(
        f"suspect IS NOT NULL AND n * 100 >= total * {min_percent}"
    )
    return heavy_hitters.selectExpr("field", "suspect AS value", "n AS approx_rows")


def _hll_sketch(value: Column) -> Column:
    # Hash the input because HLL sketches ignore empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _SKETCH_PRECISION)
