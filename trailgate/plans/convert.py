"""Tables from other forms of their values: movements from fixes, values from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgate.functions.geometry import parse_linestring_wkt
from trailgate.functions.timestamps import parse_timestamp_text
from trailgate.operators.tracks import movements_of
from trailgate.session import written
from trailgate.sources.tables import read_table


def segments_from_wkt(texts: DataFrame, key: list[str], text: str = "wkt") -> DataFrame:
    """``key`` columns with ``geom`` parsed from two-point WKT line text (NULL if malformed)."""
    return texts.select(*key, parse_linestring_wkt(text).alias("geom"))


def timestamps_from_text(texts: DataFrame, key: list[str], text: str, out: str) -> DataFrame:
    """``key`` columns with ``out`` parsed from timestamp text with up to seven fractional digits."""
    return texts.select(*key, parse_timestamp_text(text).alias(out))


def derive_movements(spark: SparkSession, root: str) -> DataFrame:
    """Write the movements between consecutive usable fixes as a table; returns it."""
    return written(movements_of(read_table(spark, root, "locations")), "derived_movements")
