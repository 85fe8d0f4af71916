import pytest
from pyspark.sql import functions as F

from tests.shapes import SHAPE_U, point, ring, segment
from trailgate import schemas
from trailgate.operators.fence import build_fence_index, with_point_inside, with_segment_inside

POINT_CASES = [
    ((1, 1), True),  # interior
    ((1, 6), True),  # ray runs along an edge
    ((11, 1), False),  # exterior
    ((0, 5), False),  # on an edge
    ((0, 0), False),  # on a vertex
    ((3, 3), False),  # in the hole
    ((2, 3), False),  # on the hole's edge
    ((5, 8), False),  # in the notch
]

SEGMENT_CASES = [
    ((1, 1, 9, 1), True),  # interior
    ((1, 1, 11, 1), False),  # one end outside
    ((2, 8, 8, 8), False),  # both ends inside, crosses the notch
    ((1, 3, 5, 3), False),  # crosses the hole
    ((1, 1, 5, 5), False),  # crosses the hole through two vertices
    ((0, 5, 1, 5), True),  # one end on an edge
    ((0, 5, 10, 5), True),  # both ends on edges
    ((3, 7, 5, 5), True),  # grazes a vertex
    ((2, 6, 8, 6), True),  # runs partly along an edge
    ((0, 1, 0, 9), False),  # runs wholly along an edge
    ((4, 8, 6, 8), False),  # spans the notch, edge to edge
    ((1, 1, 1, 1), True),  # zero length, interior point
    ((0, 5, 0, 5), False),  # zero length, on an edge
]


@pytest.fixture(scope="module")
def u_index(spark):
    b = spark.createDataFrame(
        [("A", SHAPE_U), ("N", None), ("E", [])], schemas.BOUNDARIES
    )
    return build_fence_index(b)


def test_point_truth_table(spark, u_index):
    rows = [("A", i, point(*xy)) for i, (xy, _) in enumerate(POINT_CASES)]
    df = spark.createDataFrame(rows, "project_id string, i int, geom struct<lon:double,lat:double>")
    got = {
        r["i"]: r["inside"]
        for r in with_point_inside(df, u_index, F.col("geom.lon"), F.col("geom.lat")).collect()
    }
    assert got == {i: want for i, (_, want) in enumerate(POINT_CASES)}


def test_segment_truth_table(spark, u_index):
    rows = [("A", i, segment(*xy)) for i, (xy, _) in enumerate(SEGMENT_CASES)]
    df = spark.createDataFrame(rows, "project_id string, i int, geom array<struct<lon:double,lat:double>>")
    got = {r["i"]: r["inside"] for r in with_segment_inside(df, u_index).collect()}
    assert got == {i: want for i, (_, want) in enumerate(SEGMENT_CASES)}


def test_unknown_and_empty(spark, u_index):
    df = spark.createDataFrame(
        [("A", 1, None), ("N", 2, point(1, 1)), ("E", 3, point(1, 1)), ("Z", 4, point(1, 1)),
         ("a", 5, point(1, 1))],
        "project_id string, i int, geom struct<lon:double,lat:double>",
    )
    got = {
        r["i"]: r["inside"]
        for r in with_point_inside(df, u_index, F.col("geom.lon"), F.col("geom.lat")).collect()
    }
    # NULL geometry, NULL shape, no row and a case variant are unknown; an empty shape excludes.
    assert got == {1: None, 2: None, 3: False, 4: None, 5: None}


def test_overlapping_rows_form_a_union(spark):
    b = spark.createDataFrame(
        [
            ("S", [[ring((0, 0), (4, 0), (4, 4), (0, 4))]]),
            ("S", [[ring((2, 1), (6, 1), (6, 5), (2, 5))]]),
        ],
        schemas.BOUNDARIES,
    )
    index = build_fence_index(b)
    pts = spark.createDataFrame(
        [("S", 1, point(3, 3)), ("S", 2, point(2, 3)), ("S", 3, point(5, 2)), ("S", 4, point(4, 1)),
         ("S", 5, point(7, 7))],
        "project_id string, i int, geom struct<lon:double,lat:double>",
    )
    got = {
        r["i"]: r["inside"]
        for r in with_point_inside(pts, index, F.col("geom.lon"), F.col("geom.lat")).collect()
    }
    # In both parts, on one part's edge but inside the other, in one part, on both borders, out.
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False}
    segs = spark.createDataFrame(
        [("S", 1, segment(1, 3, 5, 3)), ("S", 2, segment(2, 1, 2, 4)), ("S", 3, segment(1, 4.5, 5, 4.5))],
        "project_id string, i int, geom array<struct<lon:double,lat:double>>",
    )
    got = {r["i"]: r["inside"] for r in with_segment_inside(segs, index).collect()}
    # Across the overlap; along one part's edge inside the other; through the gap above part one.
    assert got == {1: True, 2: True, 3: False}


def test_long_ring_uses_bands(spark):
    import math

    n = 2000
    circle = [(10 * math.cos(2 * math.pi * k / n), 10 * math.sin(2 * math.pi * k / n)) for k in range(n)]
    b = spark.createDataFrame([("C", [[ring(*circle)]])], schemas.BOUNDARIES)
    index = build_fence_index(b)
    pts = [(0.0, 0.0), (9.9, 0.0), (0.0, -9.9), (10.1, 0.0), (7.0, 7.0), (7.1, 7.1)]
    df = spark.createDataFrame(
        [("C", i, point(*xy)) for i, xy in enumerate(pts)],
        "project_id string, i int, geom struct<lon:double,lat:double>",
    )
    got = {
        r["i"]: r["inside"]
        for r in with_point_inside(df, index, F.col("geom.lon"), F.col("geom.lat")).collect()
    }
    assert got == {0: True, 1: True, 2: True, 3: False, 4: True, 5: False}
    segs = spark.createDataFrame(
        [("C", 0, segment(-9, 0, 9, 0)), ("C", 1, segment(-9, 0, 11, 0)), ("C", 2, segment(0, -9.9, 0, 9.9))],
        "project_id string, i int, geom array<struct<lon:double,lat:double>>",
    )
    got = {r["i"]: r["inside"] for r in with_segment_inside(segs, index).collect()}
    assert got == {0: True, 1: False, 2: True}


def test_shuffle_join_when_index_is_too_large(spark, monkeypatch):
    import trailgate.operators.fence as fence

    monkeypatch.setattr(fence, "BROADCAST_EDGE_ENTRIES", 0)
    b = spark.createDataFrame([("A", SHAPE_U), ("N", None)], schemas.BOUNDARIES)
    index = build_fence_index(b)
    assert not index.broadcast
    rows = [("A", i, segment(*xy)) for i, (xy, _) in enumerate(SEGMENT_CASES)]
    df = spark.createDataFrame(rows, "project_id string, i int, geom array<struct<lon:double,lat:double>>")
    got = {r["i"]: r["inside"] for r in with_segment_inside(df, index).collect()}
    assert got == {i: want for i, (_, want) in enumerate(SEGMENT_CASES)}
    pts = spark.createDataFrame(
        [("A", i, point(*xy)) for i, (xy, _) in enumerate(POINT_CASES)],
        "project_id string, i int, geom struct<lon:double,lat:double>",
    )
    got = {
        r["i"]: r["inside"]
        for r in with_point_inside(pts, index, F.col("geom.lon"), F.col("geom.lat")).collect()
    }
    assert got == {i: want for i, (_, want) in enumerate(POINT_CASES)}


def test_edges_within_the_region_do_not_bound_it(spark):
    square = lambda x, y, w, h: ring((x, y), (x + w, y), (x + w, y + h), (x, y + h))
    b = spark.createDataFrame(
        [
            ("S", [[square(0, 0, 2, 4)]]),  # two parts that share the edge x = 2
            ("S", [[square(2, 0, 2, 4)]]),
            ("H", [[square(0, 0, 9, 9), square(1, 1, 4, 4), square(3, 3, 4, 4)]]),  # overlapping holes
        ],
        schemas.BOUNDARIES,
    )
    index = build_fence_index(b)
    points = [("S", 2, 1, True), ("S", 2, 0, False), ("S", 2, 4, False), ("S", 0, 1, False), ("H", 4, 4, False), ("H", 3, 4, False)]
    points += [("H", 2, 2, False), ("H", 8, 8, True), ("H", 5, 4, False), ("H", 5, 2, False)]
    rows = [(p, i, point(x, y)) for i, (p, x, y, _) in enumerate(points)]
    df = spark.createDataFrame(rows, "project_id string, i int, geom struct<lon:double,lat:double>")
    got = {r["i"]: r["inside"] for r in with_point_inside(df, index, F.col("geom.lon"), F.col("geom.lat")).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(points)}
    segments = [
        ("S", (2, 1, 2, 3), True),  # along the shared edge
        ("S", (2, 0, 2, 4), True),
        ("S", (1, 2, 3, 2), True),  # across it
        ("S", (0, 0, 4, 0), False),  # along the outer edges of both
        ("S", (2, 3, 2, 5), False),
        ("H", (0.5, 5, 3, 5), True),  # along one hole's edge, up to the other hole
        ("H", (0.5, 5, 4, 5), False),  # on along that edge within the other hole
        ("H", (2, 6, 8, 6), False),
    ]
    rows = [(p, i, segment(*xy)) for i, (p, xy, _) in enumerate(segments)]
    df = spark.createDataFrame(rows, "project_id string, i int, geom array<struct<lon:double,lat:double>>")
    got = {r["i"]: r["inside"] for r in with_segment_inside(df, index).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(segments)}
