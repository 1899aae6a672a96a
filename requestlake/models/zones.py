"""K-means clustering of request locations into compact service zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    struct,
)

from requestlake.functions.geo import BoundingBox
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize

Point = tuple[float, float]

# K-means trains on the cell centroids of a grid covering the requests, with this many cells per
# side. The cells are much smaller than any zone, and their number doesn't grow with the data.
_GRID_SIDE = 256


def cluster_service_zones(
    silver: DataFrame, city_bounds: BoundingBox, num_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Assign each request within `city_bounds` to the nearest of `num_zones` k-means centroids.

    Distance is Euclidean in degrees. No zone is empty if there are enough distinct points.
    """
    points = materialize(
        silver.filter(city_bounds.holds()).select(KEY, "latitude", "longitude")
    )
    centroids = _reseed_empty_zones(
        points, _fit_kmeans(points, num_zones, seed), num_zones
    )
    latitudes, longitudes = (lit(list(values)) for values in zip(*centroids))
    return _with_zone(points, centroids).select(
        KEY,
        "zone_id",
        get(latitudes, "zone_id").alias("centre_latitude"),
        get(longitudes, "zone_id").alias("centre_longitude"),
    )


def city_bounding_box(silver: DataFrame) -> BoundingBox:
    """Estimate the city's bounding box from request coordinates.

    The 5th to 95th percentile range is tripled. This includes the outskirts but excludes zero
    and swapped coordinates, which would otherwise form their own clusters.
    """
    located_df = silver.filter("NOT is_missing_location")
    quantiles = located_df.approxQuantile(
        ["latitude", "longitude"], [0.05, 0.95], 0.001
    )
    ranges = (bounds or (0, 0) for bounds in quantiles)
    return BoundingBox(*((2 * low - high, 2 * high - low) for low, high in ranges))


def _fit_kmeans(points: DataFrame, num_zones: int, seed: int) -> list[Point]:
    min_latitude, min_longitude, extent = points.selectExpr(
        "coalesce(min(latitude), 0)",
        "coalesce(min(longitude), 0)",
        "greatest(max(latitude) - min(latitude), max(longitude) - min(longitude))",
    ).first()
    if not extent or num_zones == 1:
        return [(min_latitude, min_longitude)]
    cell_size = extent / _GRID_SIDE
    grid_row = floor((col("latitude") - min_latitude) / cell_size)
    grid_column = floor((col("longitude") - min_longitude) / cell_size)
    cells = points.groupBy(grid_row, grid_column).agg(
        array(avg("latitude"), avg("longitude")).alias("mean"),
        count("*").alias("weight"),
    )
    training_df = materialize(cells.select("mean", "weight")).withColumn(
        "features", array_to_vector("mean")
    )
    model = KMeans(k=num_zones, seed=seed, weightCol="weight", tol=cell_size / 2).fit(
        training_df
    )
    return [
        (float(latitude), float(longitude))
        for latitude, longitude in model.clusterCenters()
    ]


def _reseed_empty_zones(
    points: DataFrame, centroids: list[Point], num_zones: int
) -> list[Point]:
    """Drop empty zones and seed new ones at the farthest points of the remaining zones."""
    while True:
        farthest_point = F.max(struct("distance", "latitude", "longitude")).alias(
            "worst"
        )
        farthest_by_zone = dict(
            _with_zone(points, centroids)
            .groupBy("zone_id")
            .agg(farthest_point)
            .collect()
        )
        if not farthest_by_zone:
            return centroids
        centroids = [centroids[zone_id] for zone_id in sorted(farthest_by_zone)]
        candidates = sorted(
            (point for point in farthest_by_zone.values() if point.distance > 0),
            reverse=True,
        )
        if len(centroids) == num_zones or not candidates:
            return centroids
        centroids += [
            (point.latitude, point.longitude)
            for point in candidates[: num_zones - len(centroids)]
        ]


def _with_zone(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the `zone_id` of the nearest centroid and the squared `distance` to it."""
    squared_distances = [
        expr(f"pow(latitude - {y}D, 2) + pow(longitude - {x}D, 2)")
        for y, x in centroids
    ]
    return (
        points.withColumn("distances", array(*squared_distances))
        .withColumn("distance", array_min("distances"))
        .withColumn("zone_id", expr("int(array_position(distances, distance)) - 1"))
    )
