"""Tables for map clients, built from what is public."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators.tiles import map_tiles
from trailgate.operators.tracks import tracks_of
from trailgate.session import work_dir, written
from trailgate.sources.tables import read_table


def build_published_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Write the continuous tracks of the published movements as a table; returns it."""
    return written(tracks_of(read_table(spark, root, "published_movements")), "published_tracks")


def build_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the counts by map tile with a folder for each zoom, so clients read one alone; returns the table."""
    tiles = map_tiles(read_table(spark, root, "published_locations"), read_table(spark, root, "published_movements"))
    path = f"{work_dir(spark, 'tables')}/map_tiles.parquet"
    tiles.repartition("zoom", "tile_x").write.partitionBy("zoom").parquet(path)
    return spark.read.schema(tiles.schema).parquet(path).select(*tiles.columns)
