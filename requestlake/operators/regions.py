"""Connected-component labelling of grid cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor

from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize

# Each tile spans 16 x 16 tiles of the previous level; the last level covers the whole grid.
_TILE_SIDES = (64, 1_024, 16_384, 262_144)

# Offset that makes cell indexes positive. Their absolute values must be smaller than this.
_ORIGIN = 100_000

# A cell ID is packed as row * _ROW_STEP + column, which preserves (row, column) sort order.
_ROW_STEP = 1 << 20
_FORWARD_NEIGHBOURS = (1, _ROW_STEP - 1, _ROW_STEP, _ROW_STEP + 1)


def label_regions(cells: DataFrame) -> DataFrame:
    """Label each distinct cell (`cell_y`, `cell_x`) with the minimum cell of its connected region.

    Uses 8-connectivity (edges and corners). The label is added as `region_y`, `region_x`.

    Regions are first computed within small tiles. They can only extend through a tile's boundary
    cells, so only those are passed to the next, larger tile. The tile size therefore bounds the
    work per task, and four passes are enough for a region of any size and shape.
    """
    cell_id = (
        (col("cell_y").cast("long") + _ORIGIN) * _ROW_STEP + col("cell_x") + _ORIGIN
    )
    labelled = cells.withColumn("region", cell_id)
    frontier = cells.select(cell_id.alias("cell"), cell_id.alias("region"))
    row, column = _unpack_cell_id("cell")
    for side in _TILE_SIDES:
        tiles = frontier.groupBy(floor(row / side), floor(column / side))
        merged = materialize(
            tiles.applyInArrow(
                _merge_adjacent_regions, "cell long, region long, merged long"
            )
        )
        label_mapping = (
            merged.filter("merged != region").select("region", "merged").distinct()
        )
        labelled = skew_join(labelled, label_mapping, ["region"], "left")
        labelled = labelled.withColumn("region", coalesce("merged", "region")).drop(
            "merged"
        )
        is_boundary = (row % side).isin(0, side - 1) | (column % side).isin(0, side - 1)
        frontier = merged.filter(is_boundary).selectExpr("cell", "merged AS region")
        if frontier.isEmpty():
            break
    region_y, region_x = (
        (index - _ORIGIN).cast("int") for index in _unpack_cell_id("region")
    )
    return labelled.select(
        *cells.columns, region_y.alias("region_y"), region_x.alias("region_x")
    )


def _unpack_cell_id(column: str) -> tuple[Column, Column]:
    return expr(f"{column} DIV {_ROW_STEP}"), col(column) % _ROW_STEP


def _merge_adjacent_regions(tile: pa.Table) -> pa.Table:
    """Add `merged`, the minimum region ID connected to each cell's region within the tile."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    regions, region_idx = np.unique(tile["region"].to_numpy(), return_inverse=True)

    neighbours = cells[:, None] + np.array(_FORWARD_NEIGHBOURS)
    neighbour_idx = np.searchsorted(cells, neighbours).clip(max=len(cells) - 1)
    has_neighbour = cells[neighbour_idx] == neighbours
    src = region_idx[has_neighbour.nonzero()[0]]
    dst = region_idx[neighbour_idx[has_neighbour]]

    parent = np.arange(len(regions))
    while (parent[src] != parent[dst]).any():
        roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return tile.append_column("merged", pa.array(regions[parent[region_idx]]))
