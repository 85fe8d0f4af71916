import json
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import numpy as np
from pyspark.sql import functions as F

from trailgate.functions.geometry import (
    parse_linestring_wkt,
    point_geojson,
    segment_geojson,
    segment_wkt,
)
from trailgate.functions.labels import one_decimal_label
from trailgate.functions.timestamps import iso_text, parse_timestamp_text


def expected_label(f):
    """Brute-force label: exact binary value, six significant digits half-even, one place half-up."""
    with localcontext() as ctx:
        ctx.prec = 200
        d = Decimal(float(np.float32(f)))
        if d == 0:
            return "0.0"
        e = d.adjusted()
        six = d.quantize(Decimal(1).scaleb(e - 5), rounding=ROUND_HALF_EVEN)
        one = six.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        text = format(one, "f")
    return "0.0" if text == "-0.0" else text


def test_label_examples(spark):
    cases = {0.04: "0.0", 0.25: "0.3", 0.35: "0.4", 0.456: "0.5", 12.345: "12.3", 24.0: "24.0",
             1234.549: "1234.6", 123456.7: "123457.0", 12345.25: "12345.2", -0.35: "-0.4",
             -0.04: "0.0", 0.0: "0.0", -1.0: "-1.0"}
    df = spark.createDataFrame([(k,) for k in cases], "v float")
    got = {r["v"]: r["l"] for r in df.select("v", one_decimal_label("v").alias("l")).collect()}
    for k, want in cases.items():
        assert got[float(np.float32(k))] == want, k


def test_label_against_brute_force(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([
        rng.uniform(0, 1, 300), rng.uniform(0, 1000, 300), np.exp(rng.uniform(-8, 30, 300)),
        -rng.uniform(0, 100, 100), np.round(rng.uniform(0, 100, 200), 2) + 0.05,
        np.array([0.049999, 0.05, 0.0500001, 99999.95, 999999.5, 1e17, 3.4e38]),
    ]).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "v float")
    rows = df.select("v", one_decimal_label("v").alias("l")).collect()
    bad = [(r["v"], r["l"], expected_label(r["v"])) for r in rows if r["l"] != expected_label(r["v"])]
    assert not bad, bad[:10]


def test_label_nulls(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v float")
    assert [r["l"] for r in df.select(one_decimal_label("v").alias("l")).collect()] == [None, None]


def test_wkt_round_trip(spark):
    rng = np.random.default_rng(3)
    pts = [tuple(float(x) for x in rng.uniform(-180, 180, 4)) for _ in range(200)]
    pts += [(1e-4, -153.0, 5e-324, 1.7976931348623157e308), (0.1, 0.2, -0.0, 123456789.123)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double").select(
        F.array(F.struct(F.col("a").alias("lon"), F.col("b").alias("lat")),
                F.struct(F.col("c").alias("lon"), F.col("d").alias("lat"))).alias("g"))
    out = df.select("g", segment_wkt("g").alias("w")).select("g", "w", parse_linestring_wkt("w").alias("back"))
    for r in out.collect():
        assert r["back"] == r["g"], r["w"]


def test_wkt_parser_tolerance(spark):
    texts = ["LINESTRING(1 2, 3 4)", "linestring (1 2,3 4)", "  LineString\t( 1   2 ,\n3 4 )  ",
             "LINESTRING(1 2, 3 4, 5 6)", "POINT(1 2)", "LINESTRING(1 2)", "LINESTRING(NaN 2, 3 4)",
             "LINESTRING(1e999 2, 3 4)", "LINESTRING(1 2, 3 4", None, "LINESTRING(-1.5E+2 .5, +3. 4e-1)"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["g"] for r in df.select(parse_linestring_wkt("t").alias("g")).collect()]
    ok = [(1.0, 2.0, 3.0, 4.0)] * 3 + [None] * 7 + [(-150.0, 0.5, 3.0, 0.4)]
    assert [None if g is None else (g[0].lon, g[0].lat, g[1].lon, g[1].lat) for g in got] == ok


def test_geojson(spark):
    df = spark.createDataFrame(
        [((-153.380942, 58.817325), [(-153.381, 58.817), (-153.48, 58.765)]), (None, None)],
        "p struct<lon:double,lat:double>, s array<struct<lon:double,lat:double>>",
    )
    rows = df.select(point_geojson("p").alias("a"), segment_geojson("s").alias("b")).collect()
    assert json.loads(rows[0]["a"]) == {"type": "Point", "coordinates": [-153.380942, 58.817325]}
    assert json.loads(rows[0]["b"]) == {
        "type": "LineString", "coordinates": [[-153.381, 58.817], [-153.48, 58.765]]}
    assert rows[1]["a"] is None and rows[1]["b"] is None


def test_timestamps(spark):
    texts = ["2015-05-27 23:30:45.0000000", "2016-01-01 20:45:55.0053057", "2016-01-01 20:45:55",
             "2016-01-01 20:45:55.1", "2016-02-30 10:00:00", "not a date", "2016-01-01 20:45:55.12345678"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_timestamp_text("t").alias("v")).collect()]
    assert got == [datetime(2015, 5, 27, 23, 30, 45), datetime(2016, 1, 1, 20, 45, 55, 5305),
                   datetime(2016, 1, 1, 20, 45, 55), datetime(2016, 1, 1, 20, 45, 55, 100000),
                   None, None, None]


def test_iso_text(spark):
    df = spark.createDataFrame(
        [(datetime(2016, 1, 1, 20, 45, 55),), (datetime(2016, 1, 1, 20, 45, 55, 5305),),
         (datetime(1960, 1, 1, 0, 0, 0, 1),)], "t timestamp_ntz")
    got = [r["s"] for r in df.select(iso_text("t").alias("s")).collect()]
    assert got == ["2016-01-01T20:45:55", "2016-01-01T20:45:55.005305", "1960-01-01T00:00:00.000001"]
