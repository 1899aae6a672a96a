"""Predict which new requests staff will flag as duplicates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lag,
    log2,
    when,
    xxhash64,
)

from requestlake.functions.dates import MICROS_PER_HOUR, day_of, epoch_micros
from requestlake.functions.text import normalize_text
from requestlake.models.effects import AdditiveModel
from requestlake.operators.proximity import find_previous_nearby
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize

_RADIUS_M = 100
_LOOK_BACK_HOURS = 7 * 24

# A recent nearby request is a weak signal for types always logged at one address, such as
# enquiries, so the model includes an interaction between evidence and request type.
_TERMS = [
    ("evidence",),
    ("evidence", "sr_type"),
    ("evidence", "wait_band", "distance_band"),
]


def predict_duplicate_flag(silver: DataFrame, since: date) -> DataFrame:
    """Score requests created on or after `since` from 0 to 1, training on earlier duplicate flags.

    Features are the elapsed time and distance to the most recent prior request of the same type at
    the same coordinates, falling back to a nearby one. Exact matches take priority because in a
    busy city almost every request has another nearby. All features are available at creation time.
    """
    input_cols = (
        "created_date",
        "latitude",
        "longitude",
        "is_missing_location",
        "duplicate",
    )
    requests = materialize(
        silver.select(KEY, normalize_text("sr_type").alias("sr_type"), *input_cols)
    )
    features = materialize(_build_features(requests))
    is_new = col("day") >= since
    train_df = features.filter(~is_new & isnotnull("duplicate"))
    model = AdditiveModel.fit(train_df, col("duplicate").cast("double"), _TERMS)
    predictions = model.predict(features.filter(is_new), "rate")
    return predictions.selectExpr(
        KEY, "round(least(greatest(rate, 0), 1), 6) AS duplicate_score"
    )


def _build_features(requests: DataFrame) -> DataFrame:
    previous_nearby = find_previous_nearby(requests, _RADIUS_M, _LOOK_BACK_HOURS)
    has_exact_match = col("hours_at_spot") <= _LOOK_BACK_HOURS
    evidence = (
        when(col("is_missing_location"), "no location")
        .when(has_exact_match, "same spot")
        .when(isnotnull("distance_m"), "close by")
    )
    elapsed_hours = coalesce(when(has_exact_match, col("hours_at_spot")), "hours_apart")
    distance_m = when(has_exact_match, 0).otherwise(col("distance_m"))
    return (
        _with_hours_since_previous_at_location(requests)
        .join(previous_nearby, KEY, "left")
        .select(
            KEY,
            "sr_type",
            "duplicate",
            day_of("created_date").alias("day"),
            evidence.alias("evidence"),
            floor(log2(1 + elapsed_hours / 6)).alias("wait_band"),
            ceil(distance_m / 35).alias("distance_band"),
        )
    )


def _with_hours_since_previous_at_location(requests: DataFrame) -> DataFrame:
    """Add the whole hours since the previous request of the same type at the same coordinates.

    Aggregates to one row per location and hour before the window sort, which limits skew.
    """
    keyed = requests.withColumns(
        {
            "spot": xxhash64("sr_type", "latitude", "longitude"),
            "hour": floor(epoch_micros("created_date") / MICROS_PER_HOUR),
        }
    )
    hourly = keyed.groupBy("spot", "hour").agg(
        F.min("created_date").alias("first_of_hour")
    )
    gap_hours = col("hour") - lag("hour").over(
        Window.partitionBy("spot").orderBy("hour")
    )
    joined = skew_join(
        keyed, hourly.withColumn("pause", gap_hours), ["spot", "hour"], "left"
    )
    return joined.withColumn(
        "hours_at_spot", expr("if(created_date > first_of_hour, 0, pause)")
    )
