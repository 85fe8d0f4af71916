"""Planar containment of fixes and movement segments in per-project export boundaries.

A project's region is the union of the parts of all its boundary rows with a non-null shape; a part
is its first ring minus its other rings. Longitude is x and latitude is y, with no wrap-around.

How it scales. Boundaries are few, but one shape may have thousands of vertices, so testing every
fix against every edge would cost rows x edges. Instead each project's edges are put into
horizontal bands of a multi-level grid (level L has bands of height ``h * 2**L``; band k of a level
covers ``[k, k + 2]`` band heights, so neighbouring bands overlap by half). Every y-range no taller
than one band height fits wholly in one band of that level, so a fix or a segment needs only the
edges of one band, found by an equi-join on (project, level, band). The index is small and, after a
size check, broadcast: fact rows are never shuffled for the geometry, and each row looks at a
handful of edges with built-in higher-order functions.

Segments use a second, two-dimensional grid of the same kind (square cells that overlap by half
in both directions). The cell that holds a segment's bounding box lists every edge that could meet
it. Most segments meet no edge; they are classified by one end point, using the level-0 band. Only
segments that touch or cross an edge take the full test, with the band of their own height.

Results are three-valued: NULL when the geometry is NULL or the project has no non-null shape.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

EDGES_PER_BAND = 8
MAX_BASE_BANDS = 1 << 14
# Largest number of edge entries (summed over bands and levels) that is broadcast to executors.
BROADCAST_EDGE_ENTRIES = 4_000_000
# Intersections this close outside an edge's ends still cut the segment, so that a segment
# passing exactly through a vertex is cut there whatever the rounding of the two edges.
_CUT_SLACK = 1e-12
# Pieces shorter than this share of their segment are rounding artefacts and are not classified.
_MIN_PIECE = 1e-12

MAX_CELLS_ACROSS = 1 << 10
# Distance, in degrees, under which a segment and an edge are taken to meet when screening
# segments; screening errs towards the full test, never away from it.
_MEET_SLACK = 1e-9

INTERIOR, BORDER, EXTERIOR = 2, 1, 0
# How far beside a point on an edge, in degrees, its surroundings are tested.
_BESIDE = 1e-10

EDGE = StructType(
    [
        StructField("p", LongType()),
        StructField("r", IntegerType()),
        StructField("x1", DoubleType()),
        StructField("y1", DoubleType()),
        StructField("x2", DoubleType()),
        StructField("y2", DoubleType()),
    ]
)
EDGES = ArrayType(EDGE)

# The geometry expressions are large trees of higher-order functions over fixed helper columns.
# They are built once per Spark application and reused, instead of being rebuilt call by call.
_BUILT: dict[tuple, object] = {}


def _built_once(build):
    def cached(*args):
        key = (SparkContext._active_spark_context.applicationId, build.__name__, args)
        if key not in _BUILT:
            _BUILT[key] = build(*args)
        return _BUILT[key]

    cached.__name__ = build.__name__
    cached.__doc__ = build.__doc__
    return cached


@dataclass
class FenceIndex:
    """Per-project band index of boundary edges.

    meta: one row per project with a boundary row: ``_f_project``, ``_f_has_shape`` and the
    bounding box, base band height and top level of its edges (NULL when it has no edge).
    bands: ``_f_project``, ``_f_level``, ``_f_band``, ``_f_edges`` (array of edge structs with
    the part key ``p``, the ring ``r`` and ends ``x1, y1, x2, y2``).
    """

    meta: DataFrame
    bands: DataFrame
    cells: DataFrame
    broadcast: bool

    def meta_side(self) -> DataFrame:
        return F.broadcast(self.meta) if self.broadcast else self.meta

    def band_side(self) -> DataFrame:
        return F.broadcast(self.bands) if self.broadcast else self.bands

    def cell_side(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per ring edge of every non-null shape: project_id, part key p, ring r (0 is the shell),
    x1, y1, x2, y2.

    Rings that are not closed are closed implicitly. Parts of different rows of one project get
    different keys, so that overlapping parts are treated as a union and not by parity. A repeated
    row counts once.
    """
    shaped = boundaries.where(F.col("shape").isNotNull()).select(
        "project_id", "shape", F.xxhash64("shape").alias("shape_hash")
    ).dropDuplicates(["project_id", "shape_hash"])
    parts = shaped.select(
        "project_id", "shape_hash", F.posexplode("shape").alias("part_no", "part")
    )
    rings = parts.select(
        "project_id",
        F.xxhash64("shape_hash", "part_no").alias("p"),
        F.posexplode("part").alias("r", "ring"),
    ).where(F.size("ring") >= 2)
    n = F.size("ring")
    closed = F.try_element_at("ring", F.lit(1)) == F.try_element_at("ring", F.lit(-1))
    count = F.when(closed, n - 1).otherwise(n)

    def edge(i: Column) -> Column:
        a = F.element_at("ring", i)
        b = F.element_at("ring", (i % n) + 1)
        return F.struct(
            a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")
        )

    edges = rings.select(
        "project_id", "p", "r", F.explode(F.transform(F.sequence(F.lit(1), count), edge)).alias("e")
    )
    return edges.select("project_id", "p", "r", "e.x1", "e.y1", "e.x2", "e.y2")


def build_fence_index(boundaries: DataFrame, edges: DataFrame | None = None, tolerance: float = 0.0) -> FenceIndex:
    """Build the band index of ``boundaries`` (project_id, shape).

    ``edges`` may be given instead of being derived from the shapes (used for curved-edge
    variants that bring their own edge rows with the same columns). ``tolerance`` is the largest one that
    the index will be asked for.
    """
    if edges is None:
        edges = boundary_edges(boundaries)
    status = boundaries.groupBy("project_id").agg(
        F.bool_or(F.col("shape").isNotNull()).alias("_f_has_shape")
    )
    extent = edges.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_f_edges"),
        (F.min(F.least("x1", "x2")) - tolerance).alias("_f_xmin"),
        (F.max(F.greatest("x1", "x2")) + tolerance).alias("_f_xmax"),
        (F.min(F.least("y1", "y2")) - tolerance).alias("_f_ymin"),
        (F.max(F.greatest("y1", "y2")) + tolerance).alias("_f_ymax"),
    )
    base_bands = F.least(
        F.greatest(F.ceil(F.col("_f_edges") / EDGES_PER_BAND), F.lit(1)), F.lit(MAX_BASE_BANDS)
    )
    height = F.col("_f_ymax") - F.col("_f_ymin")
    width = F.col("_f_xmax") - F.col("_f_xmin")
    side = F.greatest(width, height)
    cells_across = F.least(
        F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.sqrt(F.col("_f_edges")) * 2, F.lit(1.0))))),
        F.lit(float(MAX_CELLS_ACROSS)),
    )
    meta = (
        status.join(extent, "project_id", "left")
        .withColumn("_f_nb", base_bands)
        .withColumn("_f_h", F.when(height > 0, height / F.col("_f_nb")).otherwise(F.lit(1.0)))
        .withColumn("_f_top", F.ceil(F.log2(F.col("_f_nb").cast("double"))).cast("int"))
        .withColumn("_f_s", F.when(side > 0, side / cells_across).otherwise(F.lit(1.0)))
        .withColumn("_f_top2", F.ceil(F.log2(cells_across)).cast("int"))
        .withColumnRenamed("project_id", "_f_project")
        .select(
            "_f_project",
            "_f_has_shape",
            "_f_xmin",
            "_f_xmax",
            "_f_ymin",
            "_f_ymax",
            "_f_h",
            "_f_top",
            "_f_s",
            "_f_top2",
        )
    )
    grid = meta.select("_f_project", "_f_ymin", "_f_h", "_f_top").where(F.col("_f_ymin").isNotNull())
    placed = edges.join(grid, edges["project_id"] == grid["_f_project"])
    lo = F.least("y1", "y2") - F.col("_f_ymin")
    # Points just beside a border point are looked at too.
    hi = F.greatest("y1", "y2") - F.col("_f_ymin") + max(2 * _BESIDE, 4 * tolerance)
    with_level = placed.select(
        "_f_project",
        F.struct("p", "r", "x1", "y1", "x2", "y2").alias("edge"),
        lo.alias("a"),
        hi.alias("b"),
        "_f_h",
        F.explode(F.sequence(F.lit(0), F.col("_f_top"))).alias("_f_level"),
    )
    band_height = F.col("_f_h") * F.pow(F.lit(2.0), F.col("_f_level"))
    first = F.greatest(F.floor(F.col("a") / band_height) - 1, F.lit(0))
    last = F.floor(F.col("b") / band_height)
    entries = with_level.select(
        "_f_project", "_f_level", "edge", F.explode(F.sequence(first, last)).alias("_f_band")
    )
    bands = entries.groupBy("_f_project", "_f_level", "_f_band").agg(
        F.collect_list("edge").alias("_f_edges")
    )
    cells = _cell_index(edges, meta)
    meta = meta.persist()
    bands = bands.persist()
    cells = cells.persist()
    # One job materialises all three parts and measures them for the broadcast decision.
    sizes = (
        bands.select(F.size("_f_edges").alias("n"), F.lit(0).alias("p"))
        .unionByName(cells.select(F.size("_f_cedges").alias("n"), F.lit(0).alias("p")))
        .unionByName(meta.select(F.lit(0).alias("n"), F.lit(1).alias("p")))
        .agg(F.sum("n").alias("entries"), F.sum("p").alias("projects"))
        .first()
    )
    entries, projects = sizes["entries"] or 0, sizes["projects"] or 0
    broadcast = entries <= BROADCAST_EDGE_ENTRIES and projects <= 1_000_000
    return FenceIndex(meta=meta, bands=bands, cells=cells, broadcast=broadcast)


def _cell_index(edges: DataFrame, meta: DataFrame) -> DataFrame:
    """Edges listed under every cell (of every level) that their bounding box overlaps."""
    grid = meta.select("_f_project", "_f_xmin", "_f_ymin", "_f_s", "_f_top2").where(
        F.col("_f_xmin").isNotNull()
    )
    placed = edges.join(grid, edges["project_id"] == grid["_f_project"])
    with_level = placed.select(
        "_f_project",
        F.struct("p", "r", "x1", "y1", "x2", "y2").alias("edge"),
        (F.least("x1", "x2") - F.col("_f_xmin")).alias("ax"),
        (F.greatest("x1", "x2") - F.col("_f_xmin")).alias("bx"),
        (F.least("y1", "y2") - F.col("_f_ymin")).alias("ay"),
        (F.greatest("y1", "y2") - F.col("_f_ymin")).alias("by"),
        "_f_s",
        F.explode(F.sequence(F.lit(0), F.col("_f_top2"))).alias("_f_clevel"),
    )
    size = F.col("_f_s") * F.pow(F.lit(2.0), F.col("_f_clevel"))

    def cover(lo: str, hi: str) -> Column:
        return F.sequence(
            F.greatest(F.floor(F.col(lo) / size) - 1, F.lit(0)), F.floor(F.col(hi) / size)
        )

    entries = with_level.select(
        "_f_project", "_f_clevel", "edge", F.explode(cover("ax", "bx")).alias("_f_cx"), "ay", "by", "_f_s"
    ).select(
        "_f_project", "_f_clevel", "_f_cx", "edge", F.explode(cover("ay", "by")).alias("_f_cy")
    )
    return entries.groupBy("_f_project", "_f_clevel", "_f_cx", "_f_cy").agg(
        F.collect_list("edge").alias("_f_cedges")
    )


# ---------------------------------------------------------------------------------------------
# Predicates over one edge struct e (fields p, x1, y1, x2, y2) and a point (x, y).


def _cross(e: Column, x: Column, y: Column) -> Column:
    """Twice the signed area of (edge start, edge end, point); positive when the point is left."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        (_cross(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _ray_crossing(e: Column, x: Column, y: Column) -> Column:
    """The edge crosses the ray from the point towards +x (half-open in y)."""
    return ((e["y1"] > y) != (e["y2"] > y)) & (_cross(e, x, y) * (e["y2"] - e["y1"]) > 0)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound name, like SQL's LET)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def covered(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point that lies on no edge is in a part: within its shell and within none of its holes.

    ``edges`` must hold every edge whose y-range contains y. Each ring is tested by itself, so parts and holes may
    overlap.
    """
    crossed = F.transform(
        F.filter(edges, lambda e: _ray_crossing(e, x, y)), lambda e: F.struct(e["p"].alias("p"), e["r"].alias("r"))
    )

    def around(rings: Column) -> Column:
        """Of the crossed rings, those that the point is within."""
        return F.filter(F.array_distinct(rings), lambda k: F.size(F.filter(rings, lambda j: j == k)) % 2 == 1)

    def within(rings: Column) -> Column:
        in_hole = lambda k: F.exists(rings, lambda j: (j["p"] == k["p"]) & (j["r"] > 0))
        return F.exists(rings, lambda k: (k["r"] == 0) & ~in_hole(k))

    return _let(crossed, lambda rings: _let(around(rings), within))


def _class_of(sides: Column) -> Column:
    """Class of a border point from whether the region covers the sides next to it."""
    return (
        F.when(F.forall(sides, lambda s: s), F.lit(INTERIOR))
        .when(F.exists(sides, lambda s: s), F.lit(BORDER))
        .otherwise(F.lit(EXTERIOR))
    )


def point_class(edges: Column, x: Column, y: Column) -> Column:
    """INTERIOR, BORDER or EXTERIOR of a point against the union of the parts in ``edges``.

    ``edges`` must hold every edge whose y-range contains y. Around a point on edges, each sector between
    the directions in which they leave it is in the region or not: the point is interior when all are, as on an
    edge that two parts share, and exterior when none is, as on a hole's edge within another hole.
    """

    def leaving(e: Column) -> Column:
        ends = F.array(F.struct(e["x1"].alias("x"), e["y1"].alias("y")), F.struct(e["x2"].alias("x"), e["y2"].alias("y")))
        return F.transform(
            F.filter(ends, lambda q: (q["x"] != x) | (q["y"] != y)), lambda q: F.atan2(q["y"] - y, q["x"] - x)
        )

    def sectors(angles: Column) -> Column:
        def covers(angle: Column, i: Column) -> Column:
            after = F.coalesce(F.get(angles, i + 1), F.get(angles, F.lit(0)) + 2 * math.pi)
            return _let((angle + after) / 2, lambda m: covered(edges, x + _BESIDE * F.cos(m), y + _BESIDE * F.sin(m)))

        return _class_of(F.transform(angles, covers))

    def classify(touching: Column) -> Column:
        inside = F.when(covered(edges, x, y), F.lit(INTERIOR)).otherwise(F.lit(EXTERIOR))
        around = _let(F.array_sort(F.array_distinct(F.flatten(F.transform(touching, leaving)))), sectors)
        return F.when(F.size(touching) == 0, inside).otherwise(around)

    return _let(F.filter(edges, lambda e: _on_edge(e, x, y)), classify)


def _near_class(edges: Column, x: Column, y: Column, tolerance: float) -> Column:
    """As ``point_class``, where a point within ``tolerance`` of an edge counts as on it."""

    def near(e: Column) -> Column:
        sx, sy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        along = F.coalesce(F.try_divide((x - e["x1"]) * sx + (y - e["y1"]) * sy, sx * sx + sy * sy), F.lit(0.0))
        along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
        return F.hypot(x - e["x1"] - along * sx, y - e["y1"] - along * sy) <= tolerance

    turns = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: k * (math.pi / 4))
    around = F.forall(turns, lambda a: covered(edges, x + 2 * tolerance * F.cos(a), y + 2 * tolerance * F.sin(a)))
    inside = F.when(covered(edges, x, y), F.lit(INTERIOR)).otherwise(F.lit(EXTERIOR))
    return F.when(F.exists(edges, near), F.when(around, F.lit(INTERIOR)).otherwise(F.lit(BORDER))).otherwise(inside)


@_built_once
def _segment_stage_columns(tolerance: float) -> list[dict[str, Column]]:
    """Columns, in dependency order, that test segments of rows with ``_f_active`` set.

    The segment runs from (_f_px, _f_py) to (_f_qx, _f_qy); ``_f_sedges`` must hold every edge
    whose y-range meets the segment's. The segment is cut at every point where it meets an edge;
    a piece that runs along an edge is classified by its two sides, every other piece by its midpoint.
    ``_f_full`` is true when the segment lies in the closed region and meets its interior. Each
    intermediate array (edges near the segment, cut positions, runs along edges, piece
    classes) is a column of its own, so it is computed once per row.
    """
    px, py, qx, qy = (F.col(c) for c in ("_f_px", "_f_py", "_f_qx", "_f_qy"))
    rx = qx - px
    ry = qy - py
    rr = rx * rx + ry * ry
    e_all = F.col("_f_sedges")
    hits = F.col("_f_hits")

    def near(e: Column) -> Column:
        return (
            (F.least(px, qx) <= F.greatest(e["x1"], e["x2"]) + tolerance)
            & (F.least(e["x1"], e["x2"]) <= F.greatest(px, qx) + tolerance)
            & (F.least(py, qy) <= F.greatest(e["y1"], e["y2"]) + tolerance)
            & (F.least(e["y1"], e["y2"]) <= F.greatest(py, qy) + tolerance)
        )

    def cuts_of(e: Column) -> Column:
        sx = e["x2"] - e["x1"]
        sy = e["y2"] - e["y1"]
        ax = e["x1"] - px
        ay = e["y1"] - py
        denom = rx * sy - ry * sx
        t = F.try_divide(ax * sy - ay * sx, denom)
        u = F.try_divide(ax * ry - ay * rx, denom)
        crossing = (
            (t >= -_CUT_SLACK) & (t <= 1 + _CUT_SLACK) & (u >= -_CUT_SLACK) & (u <= 1 + _CUT_SLACK)
        )
        ta = F.try_divide(ax * rx + ay * ry, rr)
        tb = F.try_divide((e["x2"] - px) * rx + (e["y2"] - py) * ry, rr)
        collinear = (denom == 0) & ((ax * ry - ay * rx) == 0)
        empty = F.array().cast("array<double>")
        if tolerance:
            # Ends of the edge that the segment passes, too: it may run along the edge without being parallel.
            limit = tolerance * F.sqrt(rr)
            close = lambda x, y: F.abs((x - px) * ry - (y - py) * rx) <= limit
            ends = F.array(F.when(close(e["x1"], e["y1"]), ta), F.when(close(e["x2"], e["y2"]), tb), F.when(crossing, t))
            return F.filter(ends, lambda at: at.isNotNull())
        return F.when(denom != 0, F.when(crossing, F.array(t)).otherwise(empty)).when(
            collinear, F.array(ta, tb)
        ).otherwise(empty)

    def span_of(e: Column) -> Column:
        sx = e["x2"] - e["x1"]
        sy = e["y2"] - e["y1"]
        ax = e["x1"] - px
        ay = e["y1"] - py
        collinear = ((rx * sy - ry * sx) == 0) & ((ax * ry - ay * rx) == 0)
        ta = F.try_divide(ax * rx + ay * ry, rr)
        tb = F.try_divide((e["x2"] - px) * rx + (e["y2"] - py) * ry, rr)
        lo = F.greatest(F.least(ta, tb), F.lit(0.0))
        hi = F.least(F.greatest(ta, tb), F.lit(1.0))
        return F.struct(lo.alias("lo"), hi.alias("hi"), (collinear & (lo < hi)).alias("ok"))

    clipped = F.transform(
        F.filter(
            F.flatten(F.transform(hits, cuts_of)),
            lambda t: (t >= -_CUT_SLACK) & (t <= 1 + _CUT_SLACK),
        ),
        lambda t: F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0)),
    )
    cuts = F.col("_f_cuts")
    spans = F.col("_f_spans")
    mids = F.transform(
        F.filter(
            F.sequence(F.lit(2), F.size(cuts)),
            lambda i: (F.element_at(cuts, i) - F.element_at(cuts, i - 1)) > _MIN_PIECE,
        ),
        lambda i: (F.element_at(cuts, i) + F.element_at(cuts, i - 1)) / 2,
    )

    length = F.sqrt(rr)

    def piece_class(tm: Column) -> Column:
        x, y = px + tm * rx, py + tm * ry
        if tolerance:
            return _near_class(e_all, x, y, tolerance)
        along = F.exists(spans, lambda s: (s["lo"] <= tm) & (tm <= s["hi"]))
        beside = F.transform(
            F.array(F.lit(_BESIDE), F.lit(-_BESIDE)), lambda d: covered(e_all, x - d * F.try_divide(ry, length), y + d * F.try_divide(rx, length))
        )
        inside = F.when(covered(e_all, x, y), F.lit(INTERIOR)).otherwise(F.lit(EXTERIOR))
        return F.when(along, _class_of(beside)).otherwise(inside)

    classes = F.col("_f_classes")
    as_segment = ~F.exists(classes, lambda c: c == EXTERIOR) & F.exists(
        classes, lambda c: c == INTERIOR
    )
    active = F.col("_f_active")
    as_point = _near_class(e_all, px, py, tolerance) if tolerance else F.col("_f_pclass")
    return [
        {"_f_hits": F.when(active, F.filter(e_all, near))},
        {
            "_f_cuts": F.array_sort(
                F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), clipped))
            ),
            "_f_spans": F.filter(F.transform(hits, span_of), lambda s: s["ok"]),
        },
        {"_f_classes": F.transform(mids, piece_class)},
        {
            "_f_full": F.when(
                active, F.when(rr == 0, as_point == INTERIOR).otherwise(as_segment)
            )
        },
    ]


# ---------------------------------------------------------------------------------------------
# Table-level operators.


# Inputs the optimizer estimates below this many bytes are spread over all cores.
SPREAD_BYTES = 256 << 20


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy geometry at least one partition per core.

    A small input (one file, one row group, or a few coalesced shuffle partitions) would run the
    geometry on one or two cores; it is redistributed round-robin, which costs little at that
    size. Larger inputs keep their partitions, whatever the size of the cluster. The estimate comes
    from the optimizer, without running anything.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimate)) < SPREAD_BYTES:
        return df.repartition(cores)
    return df


def _in_box(x: Column, y: Column) -> Column:
    return (
        (x >= F.col("_f_xmin"))
        & (x <= F.col("_f_xmax"))
        & (y >= F.col("_f_ymin"))
        & (y <= F.col("_f_ymax"))
    )


def _attach_band(df: DataFrame, index: FenceIndex, level: Column, band: Column) -> DataFrame:
    keyed = df.withColumn("_f_qlevel", level).withColumn("_f_qband", band)
    bands = index.band_side()
    joined = keyed.join(
        bands,
        (keyed["project_id"] == bands["_f_project"])
        & (keyed["_f_qlevel"] == bands["_f_level"])
        & (keyed["_f_qband"] == bands["_f_band"]),
        "left",
    )
    return joined.drop(bands["_f_project"])


def _attach_meta(df: DataFrame, index: FenceIndex) -> DataFrame:
    meta = index.meta_side()
    return df.join(meta, df["project_id"] == meta["_f_project"], "left").drop("_f_project")


_HELPERS = [
    "_f_has_shape",
    "_f_xmin",
    "_f_xmax",
    "_f_ymin",
    "_f_ymax",
    "_f_h",
    "_f_top",
    "_f_s",
    "_f_top2",
    "_f_qlevel",
    "_f_qband",
    "_f_level",
    "_f_band",
    "_f_edges",
]


def with_point_inside(
    df: DataFrame,
    index: FenceIndex,
    x: str | Column,
    y: str | Column,
    out: str = "inside",
    restricted: str | None = None,
) -> DataFrame:
    """Add ``out``: whether the point (x, y) of each row is in its project's region interior.

    NULL when x or y is NULL or the project (column ``project_id``) has no non-null shape; false
    on the border, outside, or for an empty region. With ``restricted``, also add that column:
    true when the project has a boundary row with a non-null shape.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    base = _attach_meta(spread(df).withColumns({"_f_px": xc, "_f_py": yc}), index)
    boxed, band, inside = _point_columns()
    banded = _attach_band(base, index, F.lit(0).cast("int"), band)
    extra = {out: inside}
    if restricted:
        extra[restricted] = F.coalesce(F.col("_f_has_shape"), F.lit(False))
    return banded.withColumns(extra).drop(*_HELPERS, "_f_px", "_f_py")


@_built_once
def _point_columns() -> tuple[Column, Column, Column]:
    """Box test, level-0 band and containment of the point in helper columns _f_px, _f_py."""
    px, py = F.col("_f_px"), F.col("_f_py")
    known = F.col("_f_has_shape") & px.isNotNull() & py.isNotNull()
    boxed = known & F.col("_f_ymin").isNotNull() & _in_box(px, py)
    band = F.when(boxed, F.floor((py - F.col("_f_ymin")) / F.col("_f_h")))
    edges = F.coalesce(F.col("_f_edges"), F.array().cast(EDGES))
    inside = (
        F.when(~known | F.col("_f_has_shape").isNull(), F.lit(None).cast("boolean"))
        .when(~boxed, F.lit(False))
        .otherwise(point_class(edges, px, py) == INTERIOR)
    )
    return boxed, band, inside


def _meets(e: Column, px: Column, py: Column, qx: Column, qy: Column, slack: float) -> Column:
    """The closed segment P-Q and the edge may meet (true also when too close to tell)."""
    rx, ry = qx - px, qy - py
    sx, sy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    rlen = F.sqrt(rx * rx + ry * ry)
    slen = F.sqrt(sx * sx + sy * sy)
    # Signed distances of the edge ends from line PQ, and of P and Q from the edge's line.
    d1 = F.try_divide(rx * (e["y1"] - py) - ry * (e["x1"] - px), rlen)
    d2 = F.try_divide(rx * (e["y2"] - py) - ry * (e["x2"] - px), rlen)
    d3 = F.try_divide(sx * (py - e["y1"]) - sy * (px - e["x1"]), slen)
    d4 = F.try_divide(sx * (qy - e["y1"]) - sy * (qx - e["x1"]), slen)

    def apart(a: Column, b: Column) -> Column:
        return F.coalesce(
            ((a > slack) & (b > slack)) | ((a < -slack) & (b < -slack)),
            F.lit(False),
        )

    boxes = (
        (F.least(px, qx) <= F.greatest(e["x1"], e["x2"]) + slack)
        & (F.least(e["x1"], e["x2"]) <= F.greatest(px, qx) + slack)
        & (F.least(py, qy) <= F.greatest(e["y1"], e["y2"]) + slack)
        & (F.least(e["y1"], e["y2"]) <= F.greatest(py, qy) + slack)
    )
    return boxes & ~apart(d1, d2) & ~apart(d3, d4)


def with_segment_inside(
    df: DataFrame,
    index: FenceIndex,
    geom: str = "geom",
    out: str = "inside",
    restricted: str | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``out``: whether the two-point segment ``geom`` lies wholly inside its project's region.

    True when no point of the segment is outside the closed region and some point is interior;
    NULL when the segment or one of its points is NULL, or the project has no non-null shape. Points
    within ``tolerance`` of the border count as on it; the index must have been built for that much.
    """
    g = F.col(geom)
    a, b = F.try_element_at(g, F.lit(1)), F.try_element_at(g, F.lit(2))
    base = spread(df).withColumns(
        {
            "_f_px": a["lon"],
            "_f_py": a["lat"],
            "_f_qx": b["lon"],
            "_f_qy": b["lat"],
            "_f_glen": F.size(g),
        }
    )
    base = _attach_meta(base, index)
    screen, touch, key = _segment_columns(tolerance)
    keyed = base.withColumns(screen)
    cells = index.cell_side()
    screened = keyed.join(
        cells,
        (keyed["project_id"] == cells["_f_project"])
        & (keyed["_f_qclevel"] == cells["_f_clevel"])
        & (keyed["_f_qcx"] == cells["_f_cx"])
        & (keyed["_f_qcy"] == cells["_f_cy"]),
        "left",
    ).drop(cells["_f_project"])
    screened = screened.withColumns(touch)
    banded = _attach_band(screened, index, key["level"], key["band"])
    staged = banded.withColumns(key["edges"])
    for columns in _segment_stage_columns(tolerance):
        staged = staged.withColumns(columns)
    extra = {out: key["inside"]}
    if restricted:
        extra[restricted] = F.coalesce(F.col("_f_has_shape"), F.lit(False))
    staged = staged.withColumns(extra)
    return staged.drop(
        *_HELPERS,
        *screen,
        *touch,
        *key["edges"],
        "_f_px",
        "_f_py",
        "_f_qx",
        "_f_qy",
        "_f_glen",
        "_f_clevel",
        "_f_cx",
        "_f_cy",
        "_f_cedges",
        "_f_hits",
        "_f_cuts",
        "_f_spans",
        "_f_classes",
        "_f_full",
    )


@_built_once
def _segment_columns(tolerance: float) -> tuple[dict, dict, dict]:
    """Screening keys, the touch test, and the band keys, edges and result of segment tests."""
    px, py, qx, qy = (F.col(c) for c in ("_f_px", "_f_py", "_f_qx", "_f_qy"))
    g_ok = (F.col("_f_glen") >= 2) & px.isNotNull() & py.isNotNull() & qx.isNotNull() & qy.isNotNull()
    known = F.col("_f_has_shape") & F.coalesce(g_ok, F.lit(False))
    boxed = known & F.col("_f_ymin").isNotNull() & _in_box(px, py) & _in_box(qx, qy)

    # Screen with the smallest cell that holds the segment's bounding box.
    s = F.col("_f_s")
    extent = F.greatest(F.abs(qx - px), F.abs(qy - py))
    clevel = F.least(
        F.greatest(F.ceil(F.log2(extent * (1 + 1e-9) / s)), F.lit(0)), F.col("_f_top2")
    ).cast("int")
    clevel = F.when(extent > 0, clevel).otherwise(F.lit(0))
    csize = s * F.pow(F.lit(2.0), clevel)
    screen = {
        "_f_known": known,
        "_f_boxed": boxed,
        "_f_qclevel": F.when(boxed, clevel),
        "_f_qcx": F.when(boxed, F.floor((F.least(px, qx) - F.col("_f_xmin")) / csize)),
        "_f_qcy": F.when(boxed, F.floor((F.least(py, qy) - F.col("_f_ymin")) / csize)),
    }
    near = F.coalesce(F.col("_f_cedges"), F.array().cast(EDGES))
    touch = {"_f_touch": F.exists(near, lambda e: _meets(e, px, py, qx, qy, max(_MEET_SLACK, 4 * tolerance)))}

    # A segment that meets no edge lies in one face: its start point decides, with the edges of
    # the level-0 band. Otherwise take the band of the segment's height and cut it into pieces.
    boxed_c, touch_c = F.col("_f_boxed"), F.col("_f_touch")
    h = F.col("_f_h")
    span = F.abs(qy - py)
    level = F.least(
        F.greatest(F.ceil(F.log2(span * (1 + 1e-9) / h)), F.lit(0)), F.col("_f_top")
    ).cast("int")
    level = F.when(span > 0, level).otherwise(F.lit(0))
    band = F.floor((F.least(py, qy) - F.col("_f_ymin")) / (h * F.pow(F.lit(2.0), level)))
    start_band = F.floor((py - F.col("_f_ymin")) / h)
    edges = F.coalesce(F.col("_f_edges"), F.array().cast(EDGES))
    active = F.coalesce(boxed_c & touch_c, F.lit(False))
    inside = (
        F.when(~F.col("_f_known") | F.col("_f_has_shape").isNull(), F.lit(None).cast("boolean"))
        .when(~boxed_c, F.lit(False))
        .when(~touch_c, F.col("_f_pclass") == INTERIOR)
        .otherwise(F.col("_f_full"))
    )
    key = {
        "level": F.when(boxed_c, F.when(touch_c, level).otherwise(F.lit(0))),
        "band": F.when(boxed_c, F.when(touch_c, band).otherwise(start_band)),
        "edges": {
            "_f_sedges": edges,
            "_f_active": active,
            "_f_pclass": F.when(boxed_c, point_class(edges, px, py)),
        },
        "inside": inside,
    }
    return screen, touch, key
