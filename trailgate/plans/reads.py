"""Read and export jobs over the published tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators import reads as R
from trailgate.plans.snapshot import Snapshot
from trailgate.session import work_dir


def first_published_locations(spark: SparkSession, root: str) -> DataFrame:
    """The first ten published fixes in creation order."""
    return R.first_published(Snapshot(spark, root).published_locations)


def first_published_movements(spark: SparkSession, root: str) -> DataFrame:
    """The first ten published movements in creation order."""
    return R.first_published(Snapshot(spark, root).published_movements)


def earliest_locations_geojson(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest published fixes with GeoJSON points."""
    return R.earliest_locations(Snapshot(spark, root).published_locations)


def earliest_movements_geojson(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest published movements with GeoJSON lines."""
    return R.earliest_movements(Snapshot(spark, root).published_movements)


def export_locations_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Every published fix as a GeoJSON Feature."""
    features = R.location_features(Snapshot(spark, root).published_locations)
    R.write_features(features, f"{work_dir(spark, 'export')}/locations.geojsonl")
    return features


def export_movements_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Every published movement as a GeoJSON Feature."""
    features = R.movement_features(Snapshot(spark, root).published_movements)
    R.write_features(features, f"{work_dir(spark, 'export')}/movements.geojsonl")
    return features


def export_movements_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Every source movement's segment as WKT."""
    return R.movement_wkt(Snapshot(spark, root).movements)


# A typical map-user query: published fixes per project and month from a given day on, with
# the day passed as a parameter.
MONTHLY_FIXES_SQL = """
SELECT project_id, date_trunc('MONTH', fix_date) AS month, count(*) AS fixes,
       min(fix_date) AS first_fix, max(fix_date) AS last_fix
FROM published_locations
WHERE fix_date >= :since
GROUP BY project_id, date_trunc('MONTH', fix_date)
"""


def ad_hoc_published_sql(spark: SparkSession, root: str) -> DataFrame:
    """Run a read-only map-user query (fixes per project and month) on the published tables."""
    s = Snapshot(spark, root)
    tables = {
        "published_locations": s.published_locations,
        "published_movements": s.published_movements,
    }
    from datetime import datetime

    return R.query_published(spark, MONTHLY_FIXES_SQL, tables, {"since": datetime(2016, 1, 1)})
