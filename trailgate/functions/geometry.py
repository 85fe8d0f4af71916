"""Column expressions for points and two-point segments: build, split, WKT and GeoJSON.

Points are ``struct<lon, lat>`` in WGS 84 degrees, longitude first; segments are arrays of two
points. Everything here is a built-in Spark expression, so it runs inside whole-stage codegen
or the JVM's expression evaluator, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgate.schemas import POINT, SEGMENT

# A number in WKT: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
_LINESTRING = (
    r"^\s*(?i:LINESTRING)\s*\(\s*" + _NUMBER + r"\s+" + _NUMBER + r"\s*,\s*" + _NUMBER + r"\s+"
    + _NUMBER + r"\s*\)\s*$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon: str | Column, lat: str | Column) -> Column:
    """A point from longitude and latitude; NULL when either is NULL."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))).cast(POINT)


def make_segment(x1, y1, x2, y2) -> Column:
    """A two-point segment; NULL when any coordinate is NULL."""
    coords = [_col(c) for c in (x1, y1, x2, y2)]
    ok = coords[0].isNotNull()
    for c in coords[1:]:
        ok = ok & c.isNotNull()
    seg = F.array(
        F.struct(coords[0].alias("lon"), coords[1].alias("lat")),
        F.struct(coords[2].alias("lon"), coords[3].alias("lat")),
    )
    return F.when(ok, seg).cast(SEGMENT)


def lat_of(point: str | Column) -> Column:
    return _col(point)["lat"]


def segment_point(seg: str | Column, n: int) -> Column:
    """The n-th point (1-based) of a segment, NULL when the segment or the point is absent."""
    seg = _col(seg)
    return F.try_element_at(seg, F.lit(n))


def _number_text(x: Column) -> Column:
    # Spark prints doubles with the shortest digits that read back as the same value,
    # switching to scientific notation (1.0E-4) for very small or large magnitudes.
    return x.cast("string")


def segment_wkt(seg: str | Column) -> Column:
    """'LINESTRING (x1 y1, x2 y2)' of a segment; NULL when it or one of its coordinates is NULL."""
    seg = _col(seg)
    a, b = segment_point(seg, 1), segment_point(seg, 2)
    return F.concat(
        F.lit("LINESTRING ("),
        _number_text(a["lon"]),
        F.lit(" "),
        _number_text(a["lat"]),
        F.lit(", "),
        _number_text(b["lon"]),
        F.lit(" "),
        _number_text(b["lat"]),
        F.lit(")"),
    )


def parse_linestring_wkt(text: str | Column) -> Column:
    """Parse two-point WKT line text into a segment.

    Accepts any case of the keyword, a space before the parenthesis and any white space between
    tokens. Text that is not a linestring of exactly two points with finite numbers gives NULL.
    Numbers are read with correct rounding, so printed shortest digits give back the same doubles.
    """
    text = _col(text)
    parts = [F.regexp_extract(text, _LINESTRING, i) for i in range(1, 5)]
    nums = [F.when(p != "", p).try_cast("double") for p in parts]
    finite = F.lit(True)
    for n in nums:
        finite = finite & n.isNotNull() & ~F.isnan(n) & (F.abs(n) < F.lit(float("inf")))
    return F.when(text.rlike(_LINESTRING) & finite, make_segment(*nums))


def point_geojson(point: str | Column) -> Column:
    """GeoJSON text of a point, '{"type":"Point","coordinates":[lon,lat]}'; NULL for NULL."""
    p = _col(point)
    obj = F.struct(F.lit("Point").alias("type"), F.array(p["lon"], p["lat"]).alias("coordinates"))
    return F.when(p.isNotNull(), F.to_json(obj))


def segment_geojson(seg: str | Column) -> Column:
    """GeoJSON text of a segment as a LineString in stored point order; NULL for NULL."""
    s = _col(seg)
    coords = F.transform(s, lambda p: F.array(p["lon"], p["lat"]))
    obj = F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates"))
    return F.when(s.isNotNull(), F.to_json(obj))


def point_geometry_struct(point: str | Column) -> Column:
    """The GeoJSON geometry object of a point as a struct, for nesting in a Feature."""
    p = _col(point)
    return F.when(
        p.isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(p["lon"], p["lat"]).alias("coordinates")),
    )


def in_range(point: Column) -> Column:
    """The point's longitude is within [-180, 180] and its latitude within [-90, 90]."""
    return (
        point["lon"].between(-180.0, 180.0) & point["lat"].between(-90.0, 90.0)
    )


def segment_geometry_struct(seg: str | Column) -> Column:
    """The GeoJSON LineString of a segment as a struct; NULL when it or one of its coordinates is NULL."""
    s = _col(seg)
    points = [segment_point(s, k) for k in (1, 2)]
    whole = points[0]["lon"].isNotNull() & points[0]["lat"].isNotNull() & points[1]["lon"].isNotNull() & points[1]["lat"].isNotNull()
    coordinates = F.array(*(F.array(p["lon"], p["lat"]) for p in points))
    return F.when(whole, F.struct(F.lit("LineString").alias("type"), coordinates.alias("coordinates")))
