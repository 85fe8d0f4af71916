"""Segment containment against an exact brute force with rational arithmetic."""

from fractions import Fraction as Q

import pytest

from trailgate.plans import audit
from trailgate.sources.tables import read_table


def _edges(shape, tag):
    out = []
    for pi, part in enumerate(shape or []):
        for ring in part:
            pts = [(Q(p["lon"]), Q(p["lat"])) for p in ring]
            if pts and pts[0] != pts[-1]:
                pts.append(pts[0])
            out += [((tag, pi), a, b) for a, b in zip(pts, pts[1:])]
    return out


def _cross(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _on(a, b, p):
    return (_cross(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def _classify(edges, p):
    parts = {}
    border = False
    for k, a, b in edges:
        if not (min(a[1], b[1]) <= p[1] <= max(a[1], b[1])):
            continue
        st = parts.setdefault(k, [False, 0])
        if _on(a, b, p):
            st[0] = True
            border = True
        elif (a[1] > p[1]) != (b[1] > p[1]) and _cross(a, b, p) * (b[1] - a[1]) > 0:
            st[1] += 1
    if any(not on and n % 2 == 1 for on, n in parts.values()):
        return 2
    return 1 if border else 0


def _segment_inside(edges, p, q):
    if p == q:
        return _classify(edges, p) == 2
    r = (q[0] - p[0], q[1] - p[1])
    ts = {Q(0), Q(1)}
    for _, a, b in edges:
        s = (b[0] - a[0], b[1] - a[1])
        den = r[0] * s[1] - r[1] * s[0]
        ap = (a[0] - p[0], a[1] - p[1])
        if den != 0:
            t = (ap[0] * s[1] - ap[1] * s[0]) / den
            u = (ap[0] * r[1] - ap[1] * r[0]) / den
            if 0 <= t <= 1 and 0 <= u <= 1:
                ts.add(t)
        elif ap[0] * r[1] - ap[1] * r[0] == 0:
            rr = r[0] * r[0] + r[1] * r[1]
            for v in (a, b):
                t = ((v[0] - p[0]) * r[0] + (v[1] - p[1]) * r[1]) / rr
                if 0 <= t <= 1:
                    ts.add(t)
    ts = sorted(ts)
    classes = [_classify(edges, (p[0] + (t0 + t1) / 2 * r[0], p[1] + (t0 + t1) / 2 * r[1]))
               for t0, t1 in zip(ts, ts[1:])]
    return 0 not in classes and 2 in classes


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_segments_match_exact_brute_force(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    shapes = {}
    restricted = {}
    for i, row in enumerate(read_table(spark, root, "boundaries").collect()):
        restricted[row["project_id"]] = restricted.get(row["project_id"], False) or row["shape"] is not None
        shapes.setdefault(row["project_id"], []).extend(_edges(row["shape"], i))
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in audit.geofence_movements(spark, root).collect()}
    moves = read_table(spark, root, "movements").distinct().collect()
    if name == "odd":
        moves = moves[::7]  # a spread-out seventh of the rows keeps the exact check fast
    checked = 0
    for m in moves:
        key = (m["project_id"], m["animal_id"], m["start_date"], m["end_date"])
        g = m["geom"]
        if (not restricted.get(m["project_id"]) or g is None or len(g) < 2 or g[0] is None
                or g[1] is None or None in (g[0]["lon"], g[0]["lat"], g[1]["lon"], g[1]["lat"])):
            assert got[key] is None, key
            continue
        p = (Q(g[0]["lon"]), Q(g[0]["lat"]))
        q = (Q(g[1]["lon"]), Q(g[1]["lat"]))
        want = _segment_inside(shapes[m["project_id"]], p, q)
        assert got[key] == want, (key, p, q)
        checked += 1
    assert checked > 50
