"""Counts of fixes and movements by map tile, at every zoom of a web map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgate.functions.geometry import segment_point
from trailgate.schemas import FIX_KEY, MOVEMENT_KEY

DEEPEST_ZOOM = 14
_SIDE = 1 << DEEPEST_ZOOM


def on_square(point: Column) -> Column:
    """The point on the spherical Mercator square, in tiles of the deepest zoom from its north-west corner.

    NULL without a coordinate or outside the square.
    """
    lon, lat = point["lon"], point["lat"]
    sine = F.sin(F.radians(lat))
    x = (lon + 180) / 360
    # Latitudes beyond 86 degrees lie outside the square, and the poles have no place on it.
    y = F.when(lat.between(-86, 86), 0.5 - F.log((1 + sine) / (1 - sine)) / (4 * math.pi))
    return F.when(lon.between(-180, 180) & y.between(0, 1), F.struct((x * _SIDE).alias("x"), (y * _SIDE).alias("y")))


def _tile(place: Column) -> Column:
    """Number of the tile at ``place`` along one axis; the far border belongs to the last tile."""
    return F.least(F.floor(place), F.lit(_SIDE - 1)).cast("int")


def _tiles_of_line() -> Column:
    """Tiles that the line from ``west`` to ``east`` passes through, column by column."""
    west, east = F.col("west"), F.col("east")

    def height(x: Column) -> Column:
        along = F.coalesce(F.try_divide(x - west["x"], east["x"] - west["x"]), F.lit(0.0))
        return F.when(x == east["x"], east["y"]).otherwise(west["y"] + (east["y"] - west["y"]) * along)

    def column_tiles(column: Column) -> Column:
        enters = F.when(column <= west["x"], west["y"]).otherwise(height(column.cast("double")))
        leaves = height(F.least((column + 1).cast("double"), east["x"]))
        rows = F.sequence(_tile(F.least(enters, leaves)), _tile(F.greatest(enters, leaves)))
        return F.transform(rows, lambda row: F.struct(column.alias("tile_x"), row.alias("tile_y")))

    return F.flatten(F.transform(F.sequence(_tile(west["x"]), _tile(east["x"])), column_tiles))


def _counted(tiles: DataFrame, key: list[str], name: str) -> DataFrame:
    """How many keys each deepest tile adds to itself and to the tiles around it, from which zoom on.

    In the order of a quadtree, the tiles of a key that share a larger tile follow each other. The first of them
    counts there and the others only below it, so each key counts once a tile at every zoom without
    a row for every zoom.
    """
    # Digits to base 4 name the quarter taken at each zoom.
    apart = lambda axis: F.conv(F.bin(axis), 4, 10).cast("long")
    placed = tiles.distinct().withColumn("place", apart("tile_x") + 2 * apart("tile_y"))
    before = F.lag("place").over(Window.partitionBy(*key).orderBy("place"))
    differing = F.length(F.conv(F.col("place").bitwiseXOR(before).cast("string"), 10, 4))
    since = F.coalesce(DEEPEST_ZOOM + 1 - differing, F.lit(0))
    return placed.withColumn("since", since).groupBy("tile_x", "tile_y", "since").agg(F.count("*").alias(name))


def map_tiles(fixes: DataFrame, movements: DataFrame) -> DataFrame:
    """Per zoom and tile, the distinct fixes in it and the distinct movements whose line passes through it.

    Returns zoom, tile_x (from the west), tile_y (from the north), fixes and movements. Rows without a complete
    position on the map's square are left out. Lines are straight on the square and don't wrap at 180 degrees.
    """
    points = fixes.select(*FIX_KEY, on_square(F.col("geom")).alias("at")).where("at IS NOT NULL")
    in_tile = points.select(*FIX_KEY, _tile(F.col("at.x")).alias("tile_x"), _tile(F.col("at.y")).alias("tile_y"))
    ends = [on_square(segment_point("geom", n)) for n in (1, 2)]
    lines = movements.select(*MOVEMENT_KEY, F.array_sort(F.array(*ends)).alias("ends"))
    lines = lines.where("ends[0] IS NOT NULL AND ends[1] IS NOT NULL")
    lines = lines.select(*MOVEMENT_KEY, F.col("ends")[0].alias("west"), F.col("ends")[1].alias("east"))
    crossed = lines.select(*MOVEMENT_KEY, F.explode(_tiles_of_line()).alias("tile")).select(*MOVEMENT_KEY, "tile.*")
    counts = _counted(in_tile, FIX_KEY, "fixes").unionByName(_counted(crossed, MOVEMENT_KEY, "movements"), allowMissingColumns=True)
    zooms = F.explode(F.sequence("since", F.lit(DEEPEST_ZOOM))).alias("zoom")
    larger = lambda axis: F.expr(f"shiftright({axis}, {DEEPEST_ZOOM} - zoom)").alias(axis)
    rows = counts.select("tile_x", "tile_y", "fixes", "movements", zooms)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return rows.select("zoom", larger("tile_x"), larger("tile_y"), "fixes", "movements").groupBy("zoom", "tile_x", "tile_y").agg(
        total("fixes"), total("movements")
    )
