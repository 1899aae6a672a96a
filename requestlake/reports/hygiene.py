"""Data quality issues that pass validation but split report groups or cause missing requests."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from requestlake.functions.geo import BoundingBox
from requestlake.functions.text import normalize_text
from requestlake.operators.filters import filter_non_null
from requestlake.operators.ranking import count_by
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY, LABEL_FIELDS
from requestlake.storage.scratch import materialize

# The last run of digits in a request number is its serial. The remaining text identifies the series.
_SERIAL_PATTERN = r"(?<![0-9])([0-9]++)(?=[^0-9]*+\z)"

# Serials are sorted in hierarchical blocks, so no task sorts more than this many.
SERIALS_PER_BLOCK = 2**21


def label_variants(
    silver: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or leading zeros.

    Gold groups by exact string match, so each variant appears as a separate group on dashboards.
    """
    values = filter_non_null(
        silver.unpivot([], list(fields), "field", "value"), ["value"]
    )
    normalized = regexp_replace(normalize_text("value"), "^0+(?=[0-9])", "")
    most_frequent = F.min(struct((-col("request_count")).alias("rarity"), "value"))
    return (
        count_by(values, "field", "value")
        .withColumn(
            "usual", most_frequent.over(Window.partitionBy("field", normalized))
        )
        .filter("value != usual.value")
        .selectExpr(
            "field",
            "value",
            "request_count",
            "usual.value AS usual_value",
            "-usual.rarity AS usual_count",
        )
    )


def missing_request_numbers(records: DataFrame) -> DataFrame:
    """Find the gaps in each series of request numbers, as ranges of serials.

    The source numbers requests consecutively, so a gap identifies requests that were never loaded,
    without rereading the source. A `series` is the uppercased key with its serial replaced by `#`.
    Keys with no digits, or a serial that overflows 64 bits, can't be checked for gaps, so each is
    reported in its own row as `unnumbered`.
    """
    normalized_key = trim(upper(KEY))
    keys = materialize(
        filter_non_null(records.select(KEY).distinct(), [KEY]).select(
            col(KEY).alias("unnumbered"),
            regexp_replace(normalized_key, _SERIAL_PATTERN, "#").alias("series"),
            regexp_extract(normalized_key, _SERIAL_PATTERN, 1)
            .try_cast("long")
            .alias("low"),
        )
    )
    ranges = keys.filter("low IS NOT NULL").selectExpr("series", "low", "low AS high")
    gaps_by_level = []
    for block_size in (SERIALS_PER_BLOCK, SERIALS_PER_BLOCK**2, None):
        blocks = ranges.withColumn(
            "block", expr(f"low DIV {block_size}" if block_size else "0")
        )
        next_low = lead("low").over(
            Window.partitionBy("series", "block").orderBy("low")
        )
        gaps_by_level.append(
            blocks.withColumn("next", next_low).filter("next - high > 1")
        )
        ranges = blocks.groupBy("series", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gaps = reduce(DataFrame.unionByName, gaps_by_level).selectExpr(
        "series",
        "high + 1 AS first_missing",
        "next - 1 AS last_missing",
        "next - high - 1 AS missing",
    )
    unnumbered = keys.filter("low IS NULL").select("unnumbered")
    return gaps.unionByName(unnumbered, allowMissingColumns=True)


def recover_locations(silver: DataFrame, city: BoundingBox) -> DataFrame:
    """Impute map coordinates for requests whose location is missing or outside `city`.

    `method` is `swapped` if swapping latitude and longitude gives a point in the city. The fallback
    is `address`, the most frequent valid point at the same address. Otherwise it is `none`.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    swapped_point = struct(longitude.alias("latitude"), latitude.alias("longitude"))
    requests = materialize(
        silver.select(
            KEY,
            nullif(normalize_text("street_address"), lit("")).alias("address"),
            when(city.holds(), struct(latitude, longitude)).alias("own"),
            when(city.holds("longitude", "latitude"), swapped_point).alias("swapped"),
        )
    )
    points = count_by(
        filter_non_null(requests, ["address", "own"]), "address", "own", name="n"
    )
    address_lookup = points.groupBy("address").agg(
        expr("max(struct(n, own)).own AS of_address")
    )
    joined = skew_join(
        requests.filter("own IS NULL"), address_lookup, ["address"], "left"
    )
    method = when(isnotnull("swapped"), "swapped").when(
        isnotnull("of_address"), "address"
    )
    return joined.withColumn("point", coalesce("swapped", "of_address")).select(
        KEY,
        method.otherwise("none").alias("method"),
        "point.latitude",
        "point.longitude",
    )
