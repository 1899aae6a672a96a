"""Exact spatiotemporal search for each request's latest nearby predecessor, at linear cost.

Comparing all requests in a neighbourhood would be quadratic at a busy address. Instead, the globe
is divided into grid cells small enough that any two points in a cell are within the radius. If Q
is the match for R, no request in R's cell can fall between them in time, or it would be a later
match. So R is the first request after Q in some cell that overlaps Q's search radius. Each request
is therefore exploded to the roughly fifteen cells it overlaps and compared with one request in each.

The exploded rows are never shuffled. The globe is also divided into much larger tiles, and each
request is replicated to every tile its search radius overlaps, usually just its own. A tile then
contains all candidate matches for its requests, so the expansion to cells runs locally.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from requestlake.functions.dates import MICROS_PER_HOUR, epoch_micros
from requestlake.functions.geo import (
    EARTH_RADIUS_M,
    haversine_distance_m,
    has_valid_coordinates,
)
from requestlake.operators.skew import skew_join
from requestlake.schema import KEY
from requestlake.storage.scratch import materialize, materialized

# Target number of requests per range partition (slice). Each task sorts one exploded slice, about
# 300,000 rows, even if all requests have the same type, location and timestamp.
SLICE_ROWS = 20_000

# Tile width in cells. Wider tiles replicate fewer requests, but a slice may receive one extra
# request per cell of a tile, and that overhead should stay small relative to the slice size.
_TILE_CELLS = 64

_POINT_COLUMNS = ("turn", KEY, "micros", "latitude", "longitude")
_TILE_KEYS = ("sr_type", "tile")
_PARTITION_KEYS = ("cell", *_TILE_KEYS, "slice")


def find_previous_nearby(requests: DataFrame, radius_m: float, hours: int) -> DataFrame:
    """Match each request to the latest earlier one of the same type within `radius_m` and `hours`.

    Requests are ordered by creation time, then request number. The result has `sr_number`,
    `earlier_sr_number`, `distance_m` and `hours_apart`. Unmatched requests are omitted.
    """
    cell_grid = _Grid(radius_m)
    tile_grid = _Grid(radius_m, scale=_TILE_CELLS)
    points, num_slices = _assign_sort_positions(
        requests.filter(isnotnull("sr_type") & has_valid_coordinates()), tile_grid
    )
    home_cell = when(col("tile") == tile_grid.home_cell(), cell_grid.home_cell())
    padded_df = points.unionByName(_replicate_next_slice_points(points, home_cell))
    exploded_df = _expand_to_neighbour_cells(
        padded_df.repartitionById(num_slices, "slice"), cell_grid, home_cell
    )
    latest_first = Window.partitionBy(*_PARTITION_KEYS).orderBy(desc("turn"))
    point_in_cell = when(col("at_home"), struct(*_POINT_COLUMNS))
    pairs = exploded_df.withColumn(
        "later",
        last(point_in_cell, ignorenulls=True).over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    elapsed_micros = col("later.micros") - col("micros")
    candidates = pairs.filter(elapsed_micros <= hours * MICROS_PER_HOUR).select(
        f"later.{KEY}",
        "sr_type",
        "micros",
        col(KEY).alias("earlier_sr_number"),
        haversine_distance_m("later").alias("distance_m"),
        (elapsed_micros / MICROS_PER_HOUR).alias("hours_apart"),
    )
    latest_match = F.max(
        struct("sr_type", "micros", "earlier_sr_number", "distance_m", "hours_apart")
    )
    matches = (
        candidates.filter(col("distance_m") <= radius_m)
        .groupBy(KEY)
        .agg(latest_match.alias("link"))
    )
    return matches.select(KEY, "link.*").drop("sr_type", "micros")


class _Grid:
    """A spatial grid of latitude bands, with cell diagonals just under `scale` times the radius.

    Bands have fewer cells towards the poles and wrap around at the antimeridian.
    """

    def __init__(self, radius_m: float, scale: int = 1):
        radius_deg = math.degrees(radius_m / EARTH_RADIUS_M)
        self._side = radius_deg / math.sqrt(2) * 0.999 * scale
        self._reach = radius_deg * 1.001

    def home_cell(self) -> Column:
        band = self._band(col("latitude"))
        num_cells = self._cells_in(band)
        return self._cell(band, self._step(col("longitude"), num_cells), num_cells)

    def with_reached_cells(self, points: DataFrame) -> DataFrame:
        """Explode each point to one row per `cell` in the bounding box of its search radius."""
        latitude = col("latitude")
        longitude = col("longitude")
        band = col("band")
        num_cells = col("width")
        half_span = col("half_span")
        longitude_delta_rad = asin(
            math.sin(math.radians(self._reach)) / cos(radians(latitude))
        )
        covers_pole = F.abs(latitude) + self._reach * 1.001 >= 90
        south_band = self._band(greatest(latitude - self._reach, lit(-90)))
        north_band = self._band(least(latitude + self._reach, lit(90)))
        west_index = self._step(longitude - half_span, num_cells)
        east_index = least(
            self._step(longitude + half_span, num_cells), west_index + num_cells - 1
        )
        return (
            points.withColumn(
                "half_span",
                when(covers_pole, 180).otherwise(degrees(longitude_delta_rad)),
            )
            .withColumn("band", explode(sequence(south_band, north_band)))
            .withColumn("width", self._cells_in(band))
            .withColumn("step", explode(sequence(west_index, east_index)))
            .select(
                *points.columns, self._cell(band, col("step"), num_cells).alias("cell")
            )
        )

    def _band(self, latitude: Column) -> Column:
        return floor(latitude / self._side)

    def _cells_in(self, band: Column) -> Column:
        widest_latitude = least(F.abs(band), F.abs(band + 1)) * self._side
        return floor(F.abs(cos(radians(widest_latitude))) * (360 / self._side)) + 1

    @staticmethod
    def _step(longitude: Column, num_cells: Column) -> Column:
        return floor(longitude / 360 * num_cells)

    @staticmethod
    def _cell(band: Column, step: Column, num_cells: Column) -> Column:
        return shiftleft(band, 32) + pmod(step, num_cells)


def _assign_sort_positions(
    requests: DataFrame, tile_grid: _Grid
) -> tuple[DataFrame, int]:
    """Return requests per overlapping `tile` with position (`turn`) and `slice`, and the slice count.

    The sorted output is materialized to keep the generated IDs stable. The input is materialized
    because it is read three times: to count rows, to sample the range boundaries, and to sort.
    """
    spark = requests.sparkSession
    points = requests.select(
        "sr_type",
        epoch_micros("created_date").alias("micros"),
        KEY,
        "latitude",
        "longitude",
    )
    tiled_df = tile_grid.with_reached_cells(points).withColumnRenamed("cell", "tile")
    sort_keys = (*_TILE_KEYS, "micros", KEY)
    position_cols = {
        "turn": monotonically_increasing_id(),
        "slice": spark_partition_id(),
    }
    parallelism = spark.sparkContext.defaultParallelism
    with materialized(tiled_df, spark) as materialized_df:
        num_slices = max(
            2 * parallelism, math.ceil(materialized_df.count() / SLICE_ROWS)
        )
        sorted_df = materialized_df.repartitionByRange(
            num_slices, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return materialize(sorted_df.withColumns(position_cols)), num_slices


def _expand_to_neighbour_cells(
    points: DataFrame, cell_grid: _Grid, home_cell: Column
) -> DataFrame:
    exploded_df = cell_grid.with_reached_cells(points.withColumn("home", home_cell))
    return exploded_df.selectExpr(
        *_PARTITION_KEYS, "cell = home AS at_home", *_POINT_COLUMNS
    )


def _replicate_next_slice_points(points: DataFrame, home_cell: Column) -> DataFrame:
    """For each slice of a tile, return a copy of the first point in each cell after that slice.

    At most one tile spans each slice boundary. The list is materialized so Spark knows its size.
    """
    slice_ranges = points.groupBy(*_TILE_KEYS).agg(
        F.min("slice").alias("start"), F.max("slice").alias("end")
    )
    split_tiles = materialize(slice_ranges.filter("start < end").drop("end"))
    first_points = (
        skew_join(points, split_tiles, _TILE_KEYS, "inner")
        .withColumn("cell", home_cell)
        .filter("cell IS NOT NULL AND slice > start")
        .groupBy(*_PARTITION_KEYS, "start")
        .agg(F.min(struct(*_POINT_COLUMNS)).alias("first"))
    )
    previous_slice = lag("slice").over(
        Window.partitionBy("cell", *_TILE_KEYS).orderBy("slice")
    )
    return first_points.withColumn(
        "since", coalesce(previous_slice, "start")
    ).selectExpr(*_TILE_KEYS, "first.*", "explode(sequence(since, slice - 1)) AS slice")
