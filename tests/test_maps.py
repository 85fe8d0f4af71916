"""Tracks and map tiles against plain computations over the small tables and rows made up for the tests."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from shapes import segment

from trailgate.operators.tiles import map_tiles
from trailgate.operators.tracks import tracks_of
from trailgate.schemas import TABLES
from trailgate.sources.tables import read_table


def _plain_tracks(rows):
    on_earth = lambda p: p and None not in p and abs(p["lon"]) <= 180 and abs(p["lat"]) <= 90
    kept = {}
    for r in sorted(rows, key=lambda r: -r["row_id"]):
        if r["end_date"] > r["start_date"] and r["geom"] and len(r["geom"]) == 2 and all(map(on_earth, r["geom"])):
            kept[(r["project_id"], r["animal_id"], r["start_date"], r["end_date"])] = r
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for project, animal, start, end in kept:
        parent[find((project, animal, start))] = find((project, animal, end))
    members = defaultdict(list)
    for key, r in kept.items():
        members[find((*key[:2], key[2]))].append(r)
    found = set()
    for (project, animal, _), moves in members.items():
        points = {}
        for r in sorted(moves, key=lambda r: -r["row_id"]):
            points |= {r["start_date"]: tuple(r["geom"][0]), r["end_date"]: tuple(r["geom"][1])}
        dates = sorted(points)
        found.add((project, animal, dates[0], dates[-1], len(moves), tuple(points[d] for d in dates)))
    return found


def _tracks(frame, period="month"):
    return {(*tuple(r)[:5], tuple(map(tuple, r["path"]))) for r in tracks_of(frame, period).collect()}


@pytest.mark.parametrize("period", ["month", "day"])
def test_tracks_equal_movements_joined_one_by_one(spark, data_dir, period):
    published = read_table(spark, f"{data_dir}/odd", "published_movements")
    want = _plain_tracks(published.collect())
    assert len(want) > 100 and _tracks(published, period) == want


def _movement(row_id, start, end, geom, animal="a"):
    day = datetime(2020, 1, 30)
    return (row_id, "p", animal, day + timedelta(days=start), day + timedelta(days=end), 1.0, 1.0, 1.0, None, None, None, geom, 4326)


def test_tracks_of_crossing_branching_and_broken_movements(spark):
    rows = [
        _movement(1, 0, 4, segment(0, 0, 4, 4)),  # overlaps the next without a common date
        _movement(2, 1, 3, segment(1, 1, 3, 3)),
        _movement(3, 4, 40, segment(9, 9, 5, 5)),  # another point for day 4: the lower row counts
        _movement(4, 2, 40, segment(2, 2, 6, 6)),  # joins at the end only
        _movement(5, 0, 4, segment(7, 7, 7, 7)),  # repeats the key of row 1
        _movement(6, 3, 1, segment(0, 0, 1, 1)),  # ends before it starts
        _movement(7, 3, 4, segment(0, 0, 181, 1)),
        _movement(8, 3, 4, None),
        _movement(9, 3, 4, segment(0, 0, 1, 1), "b"),
    ]
    frame = spark.createDataFrame(rows, TABLES["published_movements"])
    got = _tracks(frame)
    assert got == _plain_tracks(frame.collect()) and len(got) == 3
    assert _tracks(frame.limit(0)) == set()


def _on_square(p):
    if not p or None in p or abs(p[0]) > 180 or abs(p[1]) > 86:
        return None
    y = 0.5 - math.asinh(math.tan(math.radians(p[1]))) / (2 * math.pi)
    return ((p[0] + 180) / 360, y) if 0 <= y <= 1 else None


def _crosses(a, b, x, y, size):
    """Whether a line meets the closed square at (x, y), by exact clipping."""
    low, high = Fraction(0), Fraction(1)
    for start, end, edge in ((a[0], b[0], x), (a[1], b[1], y)):
        start, end = Fraction(start), Fraction(end)
        if start == end:
            if not edge <= start <= edge + size:
                return False
            continue
        enter, leave = sorted(((edge - start) / (end - start), (edge + size - start) / (end - start)))
        low, high = max(low, enter), min(high, leave)
    return low <= high


def _plain_tiles(fixes, movements, deepest=14):
    found = defaultdict(lambda: (set(), set()))
    for fix, point in fixes:
        if at := _on_square(point):
            for zoom in range(deepest + 1):
                found[(zoom, *(min(int(v * 2**zoom), 2**zoom - 1) for v in at))][0].add(fix)
    for key, line in movements:
        ends = [_on_square(p) for p in line or [None]]
        if None in ends:
            continue
        tiles = [(0, 0)]
        for zoom in range(deepest + 1):
            size = Fraction(1, 2**zoom)
            tiles = [(x, y) for x, y in tiles if _crosses(*ends, x * size, y * size, size)]
            for x, y in tiles:
                found[(zoom, x, y)][1].add(key)
            tiles = [(2 * x + i, 2 * y + j) for x, y in tiles for i in (0, 1) for j in (0, 1)]
    return {tile: (len(a), len(b)) for tile, (a, b) in found.items()}


def _tiles(fixes, movements):
    return {tuple(r)[:3]: tuple(r)[3:] for r in map_tiles(fixes, movements).collect()}


def test_tiles_equal_quartered_squares(spark, data_dir):
    fixes, moves = (read_table(spark, f"{data_dir}/odd", t) for t in ("published_locations", "published_movements"))
    want = _plain_tiles(
        [(r["fix_id"], r["geom"]) for r in fixes.collect()],
        [((r["project_id"], r["animal_id"], r["start_date"], r["end_date"]), r["geom"]) for r in moves.collect()],
    )
    assert len(want) > 1000 and _tiles(fixes, moves) == want


def test_tiles_of_long_lines_corners_and_repeated_fixes(spark):
    # Made-up places: steep, flat, backward and vertical lines, the corners of the map, and places off it.
    lines = [segment(-3.1, 10.3, 3.7, -20.9), segment(8.3, 1.1, 1.7, 1.3), segment(2.03, 5.1, 2.03, -4.7), segment(1, 1, 1, 1), segment(0, 0, 0, 89)]
    moves = [_movement(n, n, n + 1, line) for n, line in enumerate(lines)]
    places = [(1, 180.0, -85.0), (1, -180.0, 85.0), (1, 180.0, -85.0), (2, 0.0, 90.0), (3, 0.1, -85.06), (4, None, 1.0), (5, 7.0, 7.0), (5, 7.001, 7.0)]
    rows = [(n, "p", "a", datetime(2020, 1, 1), fix, (lon, lat), 4326) for n, (fix, lon, lat) in enumerate(places)]
    got = _tiles(spark.createDataFrame(rows, TABLES["published_locations"]), spark.createDataFrame(moves, TABLES["published_movements"]))
    want = _plain_tiles([(fix, (lon, lat)) for fix, lon, lat in places], [(n, line) for n, line in enumerate(lines) if n != 3])
    # A line without length lies in one tile at each zoom.
    x, y = _on_square((1.0, 1.0))
    for zoom in range(15):
        tile = (zoom, int(x * 2**zoom), int(y * 2**zoom))
        fixes, crossing = want.get(tile, (0, 0))
        want[tile] = (fixes, crossing + 1)
    assert got == want
