"""Change-set rules on a small hand-built scenario (all rows are made up for the test).

Projects: A has the notched shape U, B a NULL shape, C no boundary row, D shape U but is not
opted in.
"""

from datetime import datetime

import pytest

from tests.shapes import SHAPE_U, point, segment
from trailgate import schemas
from trailgate.operators import changes as C
from trailgate.operators.fence import build_fence_index

T0 = datetime(2020, 1, 1)

FIXES = [
    # fix_id, project, point, status, tracked, expected
    (1, "A", point(1, 1), None, False, "add"),
    (2, "A", point(1, 1), "H", False, None),
    (3, "A", point(11, 1), None, False, None),
    (4, "A", point(0, 5), None, False, None),
    (5, "A", point(1, 1), None, True, None),
    (6, "A", point(1, 1), "H", True, "remove"),
    (7, "A", point(3, 3), None, True, "remove"),
    (9, "B", point(11, 1), None, False, "add"),
    (10, "C", point(11, 1), None, False, "add"),
    (11, "D", point(1, 1), None, False, None),
    (12, "D", point(1, 1), None, True, None),
    (13, "A", None, None, False, None),
    (14, "A", None, None, True, None),
    (15, "A", point(1, 1), "", False, None),
    (16, "a", point(1, 1), None, False, None),
]
GONE_FIX = 8  # tracked, no source row: removed

MOVES = [
    # id, project, segment, distance, tracked, expected
    ("m1", "A", segment(1, 1, 9, 1), 8.0, False, "add"),
    ("m2", "A", segment(2, 8, 8, 8), 6.0, False, None),
    ("m3", "A", segment(1, 1, 9, 1), 0.0, False, None),
    ("m4", "A", segment(1, 1, 9, 1), 8.0, True, None),
    ("m5", "A", segment(2, 8, 8, 8), 6.0, True, "remove"),
    ("m7", "B", segment(1, 1, 11, 1), 10.0, False, "add"),
    ("m8", "C", segment(1, 1, 9, 1), 8.0, False, None),
    ("m9", "C", segment(1, 1, 9, 1), 8.0, True, None),
    ("m10", "A", segment(1, 1, 9, 1), 0.0, True, None),
    ("m11", "A", segment(1, 1, 9, 1), None, False, None),
    ("m12", "D", segment(1, 1, 9, 1), 8.0, False, None),
]


@pytest.fixture(scope="module")
def scenario(spark):
    boundaries = spark.createDataFrame([("A", SHAPE_U), ("B", None), ("D", SHAPE_U)], schemas.BOUNDARIES)
    projects = spark.createDataFrame([("A",), ("B",), ("C",), ("A",)], schemas.PROJECTS)
    loc_rows = [(p, "007", i, T0, g, s) for i, p, g, s, _, _ in FIXES]
    loc_rows.append(loc_rows[0])  # an exact repeat
    locations = spark.createDataFrame(loc_rows, schemas.LOCATIONS)
    ledger = spark.createDataFrame([(i,) for i, *_, t, _ in FIXES if t] + [(GONE_FIX,)], schemas.LOCATION_LEDGER)
    mov_rows = [(p, m, T0, T0, 1.0, d, 1.0, g) for m, p, g, d, _, _ in MOVES]
    movements = spark.createDataFrame(mov_rows, schemas.MOVEMENTS)
    mledger = spark.createDataFrame(
        [(p, m, T0, T0) for m, p, _, _, t, _ in MOVES if t] + [("A", "gone", T0, T0)],
        schemas.MOVEMENT_LEDGER,
    )
    index = build_fence_index(boundaries)
    return dict(boundaries=boundaries, projects=projects, locations=locations, ledger=ledger,
                movements=movements, mledger=mledger, index=index)


def test_fix_additions_and_removals(scenario):
    s = scenario
    add = C.locations_to_add(s["locations"], s["index"], s["ledger"], s["projects"])
    rm = C.locations_to_remove(s["ledger"], s["locations"], s["index"])
    got_add = sorted(r["fix_id"] for r in add.collect())
    got_rm = sorted(r["fix_id"] for r in rm.collect())
    assert got_add == sorted(i for i, *_, e in FIXES if e == "add")
    assert got_rm == sorted([i for i, *_, e in FIXES if e == "remove"] + [GONE_FIX])
    assert not set(got_add) & set(got_rm)


def test_movement_additions_and_removals(scenario):
    s = scenario
    add = C.movements_to_add(s["movements"], s["index"], s["boundaries"], s["mledger"], s["projects"])
    rm = C.movements_to_remove(s["mledger"], s["movements"], s["index"])
    assert sorted(r["animal_id"] for r in add.collect()) == sorted(m for m, *_, e in MOVES if e == "add")
    assert sorted(r["animal_id"] for r in rm.collect()) == sorted(
        [m for m, *_, e in MOVES if e == "remove"] + ["gone"]
    )


def test_unpublished_ignores_boundaries(scenario):
    s = scenario
    got = sorted(r["fix_id"] for r in C.unpublished_locations(s["locations"], s["ledger"], s["projects"]).collect())
    assert got == [1, 3, 4, 9, 10, 13]
