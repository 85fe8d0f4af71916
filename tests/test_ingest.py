"""Ingestion: schema enforcement, exact repeats, quarantine (rows are made up for the test)."""

from datetime import datetime

import pytest

from tests.shapes import point, ring
from trailgate import schemas
from trailgate.sources.ingest import validate_boundaries, validate_locations, validate_movements
from trailgate.sources.tables import SchemaMismatch, check_schema

T0 = datetime(2021, 3, 4, 5, 6, 7, 891011)


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([("P", 1)], "project_id string, fix_id int").schema
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, schemas.LOCATIONS, "locations")


def test_locations(spark):
    rows = [
        ("P", "007", 1, T0, point(0, 0), None),  # (0, 0) is in range and kept
        ("P", "007", 1, T0, point(0, 0), None),  # exact repeat
        ("P", "008", 2, T0, point(200, 10), None),  # out of range
        (None, "009", 3, T0, point(1, 1), None),  # missing key column
        ("P", "010", 4, T0, point(1, 1), None),  # two versions of one id
        ("P", "010", 4, T0, point(1, 2), None),
        ("P ", "0011", 5, T0, None, "Hidden: made up"),  # no position, ids kept as given
    ]
    out = validate_locations(spark.createDataFrame(rows, schemas.LOCATIONS))
    clean = {r["fix_id"]: r for r in out.clean.collect()}
    assert sorted(clean) == [1, 5]
    assert clean[5]["project_id"] == "P " and clean[5]["animal_id"] == "0011" and clean[5]["lon"] is None
    reasons = sorted((r["fix_id"], r["reason"]) for r in out.quarantine.collect())
    assert reasons == [(2, "coordinate_out_of_range"), (3, "null_key"), (4, "conflicting_copies"),
                       (4, "conflicting_copies")]
    assert dict(out.counts.get) == {"read": 7, "repeated": 1, "quarantined": 4}


def test_movements(spark):
    later = datetime(2021, 3, 5)
    seg = [point(1, 1), point(2, 2)]
    rows = [
        ("P", "A", T0, later, 1.0, -1.0, None, seg),  # negative and NULL measures are kept
        ("P", "B", later, T0, 1.0, 1.0, 1.0, seg),  # ends before it starts
        ("P", "C", T0, later, 1.0, 1.0, 1.0, [point(1, 1)]),  # one point
        ("P", "D", T0, later, 1.0, 1.0, 1.0, [point(1, 1), point(1, 95)]),  # latitude out of range
        ("P", "E", T0, later, 1.0, 1.0, 1.0, None),
    ]
    out = validate_movements(spark.createDataFrame(rows, schemas.MOVEMENTS))
    clean = {r["animal_id"]: r for r in out.clean.collect()}
    assert sorted(clean) == ["A", "E"]
    assert clean["A"]["distance"] == -1.0 and clean["A"]["speed"] is None and clean["A"]["end_lat"] == 2.0
    assert clean["E"]["start_lon"] is None
    assert sorted(r["reason"] for r in out.quarantine.collect()) == [
        "bad_geometry", "bad_geometry", "end_before_start"]


def test_boundaries(spark):
    square = [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]
    other = [[ring((2, 2), (3, 2), (3, 3))], [ring((5, 5), (6, 5), (6, 6))]]
    open_ring = [[[point(0, 0), point(1, 0), point(1, 1), point(0, 1)]]]
    rows = [("A", square), ("A", other), ("B", None), ("C", []), ("D", open_ring),
            ("E", [[ring((0, 0), (1, 0))[:3]]]), ("F", [[ring((0, 0), (181, 0), (1, 1))]])]
    out = validate_boundaries(spark.createDataFrame(rows, schemas.BOUNDARIES))
    got = {r["project_id"]: tuple(r)[1:] for r in out.summary.collect()}
    assert got == {"A": (2, 3, 3, 13, False), "B": (1, 0, 0, 0, True), "C": (1, 0, 0, 0, False)}
    merged = {r["project_id"]: r["shape"] for r in out.merged.collect()}
    assert len(merged["A"]) == 3 and merged["B"] is None and merged["C"] == []
    assert sorted(r["reason"] for r in out.quarantine.collect()) == [
        "coordinate_out_of_range", "ring_not_closed", "ring_too_short"]
