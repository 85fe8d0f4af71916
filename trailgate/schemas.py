"""Declared schemas and key columns of every table the publishing job reads or writes.

Coordinates are WGS 84 degrees, longitude first. Times carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
SEGMENT = ArrayType(POINT)
POLYGONS = ArrayType(ArrayType(ArrayType(POINT)))

SRID = 4326
ID_MAX_LENGTH = 16

FIX_KEY = ["fix_id"]
MOVEMENT_KEY = ["project_id", "animal_id", "start_date", "end_date"]

LOCATIONS = StructType(
    [
        StructField("project_id", StringType()),
        StructField("animal_id", StringType()),
        StructField("fix_id", LongType()),
        StructField("fix_date", TimestampNTZType()),
        StructField("geom", POINT),
        StructField("status", StringType()),
    ]
)

MOVEMENTS = StructType(
    [
        StructField("project_id", StringType()),
        StructField("animal_id", StringType()),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
        StructField("duration", DoubleType()),
        StructField("distance", DoubleType()),
        StructField("speed", DoubleType()),
        StructField("geom", SEGMENT),
    ]
)

BOUNDARIES = StructType([StructField("project_id", StringType()), StructField("shape", POLYGONS)])

PROJECTS = StructType([StructField("project_id", StringType())])

LOCATION_LEDGER = StructType([StructField("fix_id", LongType())])

MOVEMENT_LEDGER = StructType(
    [
        StructField("project_id", StringType()),
        StructField("animal_id", StringType()),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
    ]
)

PUBLISHED_LOCATIONS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("project_id", StringType()),
        StructField("animal_id", StringType()),
        StructField("fix_date", TimestampNTZType()),
        StructField("fix_id", LongType()),
        StructField("geom", POINT),
        StructField("srid", IntegerType()),
    ]
)

PUBLISHED_MOVEMENTS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("project_id", StringType()),
        StructField("animal_id", StringType()),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
        StructField("duration", FloatType()),
        StructField("distance", FloatType()),
        StructField("speed", FloatType()),
        StructField("duration_t", StringType()),
        StructField("distance_t", StringType()),
        StructField("speed_t", StringType()),
        StructField("geom", SEGMENT),
        StructField("srid", IntegerType()),
    ]
)

# A change feed of the fixes: edits (U) with the new values, and deletions (D).
LOCATION_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("op", StringType()),
        StructField("fix_id", LongType()),
        StructField("project_id", StringType()),
        StructField("geom", POINT),
        StructField("status", StringType()),
    ]
)

# The fixes that each movement was built from.
MOVEMENT_FIXES = StructType(
    [*MOVEMENT_LEDGER.fields, StructField("start_fix_id", LongType()), StructField("end_fix_id", LongType())]
)

# Boundaries with the period in which each was in force; the end is excluded.
BOUNDARY_HISTORY = StructType(
    [
        StructField("project_id", StringType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("shape", POLYGONS),
    ]
)

STATE_VERSIONS = StructType(
    [
        StructField("version", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("committed_at", TimestampNTZType()),
    ]
)

STATE_READS = StructType(
    [
        StructField("read_id", LongType()),
        StructField("version", LongType()),
        StructField("opened_at", TimestampNTZType()),
        StructField("closed_at", TimestampNTZType()),
    ]
)

TABLES: dict[str, StructType] = {
    "locations": LOCATIONS,
    "movements": MOVEMENTS,
    "boundaries": BOUNDARIES,
    "projects": PROJECTS,
    "location_ledger": LOCATION_LEDGER,
    "movement_ledger": MOVEMENT_LEDGER,
    "published_locations": PUBLISHED_LOCATIONS,
    "published_movements": PUBLISHED_MOVEMENTS,
    "location_changes": LOCATION_CHANGES,
    "movement_fixes": MOVEMENT_FIXES,
    "boundary_history": BOUNDARY_HISTORY,
    "region_boundaries": BOUNDARIES,
    "state_versions": STATE_VERSIONS,
    "state_reads": STATE_READS,
}

STATE_TABLES = ["published_locations", "published_movements", "location_ledger", "movement_ledger"]
# What a state store keeps: these, and the keys of movements that must not be published again.
STATE_SCHEMAS = {**{t: TABLES[t] for t in STATE_TABLES}, "withheld_movements": MOVEMENT_LEDGER}

# Columns the published tables must not leave empty, as their DDL declares them NOT NULL.
PUBLISHED_REQUIRED = {
    "published_locations": ["project_id", "animal_id", "fix_date", "fix_id"],
    "published_movements": [
        "project_id",
        "animal_id",
        "start_date",
        "end_date",
        "duration",
        "distance",
        "speed",
    ],
}

__all__ = [
    "BOUNDARIES",
    "FIX_KEY",
    "ID_MAX_LENGTH",
    "LOCATIONS",
    "LOCATION_LEDGER",
    "MOVEMENTS",
    "MOVEMENT_KEY",
    "MOVEMENT_LEDGER",
    "POINT",
    "POLYGONS",
    "PROJECTS",
    "PUBLISHED_LOCATIONS",
    "PUBLISHED_MOVEMENTS",
    "PUBLISHED_REQUIRED",
    "SEGMENT",
    "SRID",
    "STATE_SCHEMAS",
    "STATE_TABLES",
    "TABLES",
]
