"""Derived movements and exported features against plain computations over the small tables."""

import json
import math
import struct

import pytest

from trailgate.operators.reads import movement_features
from trailgate.operators.tracks import movements_of
from trailgate.sources.tables import read_table


def _km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("period", ["month", "year", "hour"])
def test_movements_equal_pairs_of_sorted_fixes(spark, data_dir, period):
    locations = read_table(spark, f"{data_dir}/odd", "locations")
    first = {}
    for r in locations.collect():
        at = (r["project_id"], r["animal_id"], r["fix_date"])
        p = r["geom"]
        if r["status"] is None and p and None not in p and abs(p["lon"]) <= 180 and abs(p["lat"]) <= 90:
            first[at] = min(first.get(at, (r["fix_id"], tuple(p))), (r["fix_id"], tuple(p)))
    fixes = sorted(first)
    want = {}
    for a, b in zip(fixes, fixes[1:]):
        if a[:2] == b[:2]:
            hours, km = (b[2] - a[2]).total_seconds() / 3600, _km(first[a][1], first[b][1])
            want[(*a, b[2])] = (first[a][0], first[b][0], hours, km, km / hours, *first[a][1], *first[b][1])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in movements_of(locations, period).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    for key, row in got.items():
        assert row[:2] == want[key][:2] and row[2:] == pytest.approx(want[key][2:], rel=1e-9, abs=1e-9)


def test_features_hold_stored_values(spark, data_dir):
    published = read_table(spark, f"{data_dir}/odd", "published_movements")
    features = {r["row_id"]: json.loads(r["feature"]) for r in movement_features(published).collect()}
    as_float = lambda x: x if x is None else struct.unpack("f", struct.pack("f", x))[0]
    rows = published.collect()
    assert len(features) == len(rows)
    for r in rows:
        found = features[r["row_id"]]
        points = None if r["geom"] is None else [list(p or [None]) for p in r["geom"]]
        if points is None or None in points[0] + points[1]:
            assert found["geometry"] is None
        else:
            assert found["geometry"] == {"type": "LineString", "coordinates": points}
        of = found["properties"]
        assert of["start_date"] == r["start_date"].isoformat() and of["speed_t"] == r["speed_t"]
        for measure in ("duration", "distance", "speed"):
            assert as_float(of[measure]) == (r[measure] if r[measure] is None or math.isfinite(r[measure]) else None)
