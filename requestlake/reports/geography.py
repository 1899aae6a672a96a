"""Geospatial reports: heat maps, hotspots and point samples for map views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    xxhash64,
)

from requestlake.functions.geo import grid_index, has_valid_coordinates
from requestlake.operators.ranking import count_by, top_k
from requestlake.operators.regions import label_regions
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize

# At this resolution, a grid cell spans about 220 metres from south to north.
CELLS_PER_DEGREE = 500

_CELL_KEYS = ("cell_y", "cell_x")


def geo_grid_counts(silver: DataFrame) -> DataFrame:
    """Return the request count, open request count and most frequent type per grid cell."""
    type_counts = (
        _with_grid_cells(silver)
        .groupBy(*_CELL_KEYS, "sr_type")
        .agg(count("*").alias("n"), count_if(isnull("closed_date")).alias("still_open"))
    )
    return type_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("n").alias("request_count"),
        F.sum("still_open").alias("still_open"),
        expr("min(struct(-n, sr_type IS NULL, sr_type)).sr_type").alias("top_type"),
        F.max("n").alias("top_type_count"),
    )


def hotspot_regions(silver: DataFrame) -> DataFrame:
    """Return grid cells with above-average request counts, labelled by region. Each region is a
    connected component of adjacent hotspot cells, identified by its minimum cell.
    """
    cells = materialize(count_by(_with_grid_cells(silver), *_CELL_KEYS))
    mean_rounded_down = cells.agg(expr("sum(request_count) DIV count(*)")).scalar()
    hotspots = label_regions(
        materialize(cells.filter(col("request_count") > mean_rounded_down))
    )
    region_keys = ("region_y", "region_x")
    totals = hotspots.groupBy(*region_keys).agg(
        count("*").alias("region_cells"),
        F.sum("request_count").alias("region_requests"),
    )
    return skew_join(hotspots, materialize(totals), region_keys, "inner").select(
        *hotspots.columns, "region_cells", "region_requests"
    )


def geo_points_sample(
    silver: DataFrame, per_ward: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `per_ward` requests with coordinates from each ward, for map views.

    `weight` is the number of requests that a point represents. Sampling is deterministic, based on
    a hash of the request number, so the map stays stable between runs.
    """
    points = silver.filter("NOT is_missing_location").select(
        KEY, "sr_type", "ward", "latitude", "longitude", "status"
    )
    sampled = top_k(
        points.withColumn("lot", xxhash64(KEY, lit(seed))),
        "lot",
        KEY,
        per_ward,
        ["ward"],
    )
    point_count = col("located")
    weight = (point_count / least(point_count, lit(per_ward))).alias("weight")
    ward_counts = count_by(points, "ward", name="located")
    return sampled.join(ward_counts, "ward").select(*points.columns, weight)


def _with_grid_cells(silver: DataFrame) -> DataFrame:
    return silver.filter(has_valid_coordinates()).withColumns(
        {
            "cell_y": grid_index("latitude", CELLS_PER_DEGREE),
            "cell_x": grid_index("longitude", CELLS_PER_DEGREE),
        }
    )
