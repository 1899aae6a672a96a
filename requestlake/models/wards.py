"""Ward imputation from request coordinates, without ward boundary data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    hypot,
    isnotnull,
    lit,
    struct,
    when,
)

from requestlake.functions.dates import day_of
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY, UNKNOWN
from requestlake.storage.scratch import materialize

# Grid resolutions in cells per degree. Cell sizes range from about 25 metres to 14 km.
_SCALES = [4096, 1024, 256, 128, 64, 8]


def impute_ward(silver: DataFrame, learn_before: date) -> DataFrame:
    """Predict the ward of every request that has coordinates and is not in the training set.

    The training set is the requests with a known ward created before `learn_before`. Later
    requests with a known ward are scored as a holdout set, so that accuracy can be measured.

    This is an approximate nearest-neighbour search. Each grid cell with training data has one
    reference point: the centroid of its most frequent ward's rows. A request gets the ward of the
    nearest reference point in the four surrounding cells at each scale, so its cost is constant.
    """
    is_training = (col("ward") != UNKNOWN) & (day_of("created_date") < learn_before)
    located_df = materialize(
        silver.filter("NOT is_missing_location").select(
            KEY,
            "ward",
            expr("least(greatest(latitude, -90), 90) AS y"),
            expr("least(greatest(longitude, -180), 180) AS x"),
            is_training.alias("teaches"),
        )
    )
    reference_points = materialize(
        _build_reference_points(located_df.filter("teaches"))
    )
    scoring_df = located_df.filter("NOT teaches")
    predictions = materialize(
        _predict(scoring_df.select("y", "x").distinct(), reference_points)
    )
    scored_df = skew_join(scoring_df, predictions, ["y", "x"], "inner")
    return scored_df.select(KEY, "ward", "predicted_ward")


def _predict(points: DataFrame, reference_points: DataFrame) -> DataFrame:
    candidates = skew_join(
        _with_neighbouring_cells(points),
        reference_points,
        ["scale", "row", "column"],
        "left",
    )
    distance = hypot(col("y") - col("landmark.y"), col("x") - col("landmark.x"))
    nearest_ward = F.min(
        when(isnotnull("landmark"), struct(distance, "landmark.ward"))
    )["ward"]
    fallback_ward = reference_points.agg(F.max("landmark")["ward"]).scalar()
    return (
        candidates.groupBy("y", "x")
        .agg(nearest_ward.alias("predicted_ward"))
        .withColumn("predicted_ward", coalesce("predicted_ward", fallback_ward))
    )


def _build_reference_points(training_df: DataFrame) -> DataFrame:
    cells = training_df.withColumn("scale", explode(lit(_SCALES))).withColumns(
        {"row": expr("floor(y * scale)"), "column": expr("floor(x * scale)")}
    )
    ward_votes = cells.groupBy("scale", "row", "column", "ward").agg(
        count("*").alias("votes"),
        expr("round(avg(y), 7) AS y"),
        expr("round(avg(x), 7) AS x"),
    )
    reference_point = F.max(struct("votes", "ward", "y", "x")).alias("landmark")
    return ward_votes.groupBy("scale", "row", "column").agg(reference_point)


def _with_neighbouring_cells(points: DataFrame) -> DataFrame:
    def explode_nearest_indices(coordinate: str) -> Column:
        position = col(coordinate) * col("scale")
        return explode(array(floor(position - 0.5), floor(position + 0.5)))

    return (
        points.withColumn("scale", explode(lit(_SCALES)))
        .withColumn("row", explode_nearest_indices("y"))
        .withColumn("column", explode_nearest_indices("x"))
    )
