"""Operators that turn change sets into the next published tables and ledgers.

Each operator is a pure function from the current table to the next one; writing is separate
(see ``trailgate.plans.state``). Deletes are anti joins on the key; appends are unions; updates
are left joins on the row id. Nothing is collected except two scalars when rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.functions.geometry import make_point, make_segment
from trailgate.functions.labels import one_decimal_label
from trailgate.schemas import (
    FIX_KEY,
    ID_MAX_LENGTH,
    LOCATION_LEDGER,
    MOVEMENT_KEY,
    MOVEMENT_LEDGER,
    PUBLISHED_LOCATIONS,
    PUBLISHED_MOVEMENTS,
    SRID,
)
from trailgate.session import checkpoint_root

LABELS = {"duration_t": "duration", "distance_t": "distance", "speed_t": "speed"}


def empty(spark, schema) -> DataFrame:
    """An empty table with the given schema."""
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------------------------
# Row ids.


def max_row_id(published: DataFrame) -> int:
    """The largest row_id of a table, 0 when it is empty."""
    return published.agg(F.max("row_id")).first()[0] or 0


def number_rows(df: DataFrame, order: list[str | Column], first: int) -> DataFrame:
    """Add ``row_id``: consecutive ids from ``first`` in ``order`` (which must be unique).

    The rows are range-partitioned and sorted, and that sorted layout is checkpointed to the
    shared checkpoint folder so that partition contents are fixed even if a task is retried.
    Row i of partition k then gets first + (rows in partitions before k) + i. Only the row count
    per partition reaches the driver, never a row; no window runs over a single partition.
    """
    checkpoint_root(df.sparkSession)
    # The range partitioner samples its input before the sort reads it; keep the input so that
    # whatever produced it (containment, joins) runs once.
    source = df.persist()
    try:
        laid_out = source.orderBy(*order).checkpoint(eager=True)
    finally:
        source.unpersist()
    with_pos = laid_out.withColumn("_n_part", F.spark_partition_id()).withColumn(
        "_n_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = sorted(
        (r["_n_part"], r["count"]) for r in with_pos.groupBy("_n_part").count().collect()
    )
    offsets = []
    running = first
    for part, count in counts:
        offsets.append((part, running))
        running += count
    # One short row per partition, joined as a table, so the plan has one size for any number of them.
    starts = df.sparkSession.createDataFrame(offsets, "_n_part int, _n_start long")
    return (
        with_pos.join(F.broadcast(starts), "_n_part")
        .withColumn("row_id", F.col("_n_start") + F.col("_n_pos"))
        .drop("_n_part", "_n_pos", "_n_start")
    )


# ---------------------------------------------------------------------------------------------
# Fixes.


def shape_location_rows(additions: DataFrame) -> DataFrame:
    """Publishable form of fixes to add: key attributes, point geometry and SRID (no row id)."""
    return additions.select(
        "project_id",
        "animal_id",
        "fix_date",
        "fix_id",
        make_point("lon", "lat").alias("geom"),
        F.lit(SRID).cast("int").alias("srid"),
    )


def delete_locations(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every row (all copies) whose fix_id is in ``keys``."""
    return published.join(keys.select("fix_id"), "fix_id", "left_anti").select(
        *PUBLISHED_LOCATIONS.fieldNames()
    )


def track_locations(ledger: DataFrame, additions: DataFrame) -> DataFrame:
    """Record the fix ids of ``additions`` as published (they are untracked by construction)."""
    return ledger.select("fix_id").unionByName(additions.select("fix_id"))


def untrack_locations(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Forget the fix ids in ``keys``."""
    return ledger.join(keys.select("fix_id"), "fix_id", "left_anti").select(
        *LOCATION_LEDGER.fieldNames()
    )


def update_geometry(published: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the point of rows chosen by row_id; ``changes`` has row_id, lon and lat.

    Changes for row ids not in the table are ignored; nothing but geom changes.
    """
    ch = changes.select("row_id", make_point("lon", "lat").alias("_new_geom"), F.lit(True).alias("_hit"))
    joined = published.join(ch, "row_id", "left")
    return joined.withColumn(
        "geom", F.when(F.col("_hit"), F.col("_new_geom")).otherwise(F.col("geom"))
    ).select(*published.columns)


def refresh_locations(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace project, animal, date and point of the rows that ``corrections`` names by row_id."""
    values = ["project_id", "animal_id", "fix_date", "geom"]
    new = corrections.withColumn("geom", make_point("lon", "lat")).select("row_id", F.struct(*values).alias("_new"))
    joined = published.join(new, "row_id", "left")
    fresh = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in values}
    return joined.withColumns(fresh).select(*published.columns)


def update_attribute(published: DataFrame, changes: DataFrame, column: str) -> DataFrame:
    """Replace one scalar column of rows chosen by row_id; its text label is left alone."""
    kind = published.schema[column].dataType
    ch = changes.select(
        "row_id", F.col(column).cast(kind).alias("_new_value"), F.lit(True).alias("_hit")
    )
    joined = published.join(ch, "row_id", "left")
    return joined.withColumn(
        column, F.when(F.col("_hit"), F.col("_new_value")).otherwise(F.col(column))
    ).select(*published.columns)


# ---------------------------------------------------------------------------------------------
# Movements.


def shape_movement_rows(additions: DataFrame) -> DataFrame:
    """Publishable form of movements to add: measures as float, segment, SRID, no labels."""
    return additions.select(
        *MOVEMENT_KEY,
        F.col("duration").cast("float").alias("duration"),
        F.col("distance").cast("float").alias("distance"),
        F.col("speed").cast("float").alias("speed"),
        F.lit(None).cast("string").alias("duration_t"),
        F.lit(None).cast("string").alias("distance_t"),
        F.lit(None).cast("string").alias("speed_t"),
        make_segment("start_lon", "start_lat", "end_lon", "end_lat").alias("geom"),
        F.lit(SRID).cast("int").alias("srid"),
    )


def delete_movements(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every row whose movement key is in ``keys``."""
    return published.join(keys.select(*MOVEMENT_KEY), MOVEMENT_KEY, "left_anti").select(
        *PUBLISHED_MOVEMENTS.fieldNames()
    )


def track_movements(ledger: DataFrame, additions: DataFrame) -> DataFrame:
    """Record the keys of ``additions`` as published."""
    return ledger.select(*MOVEMENT_KEY).unionByName(additions.select(*MOVEMENT_KEY))


def untrack_movements(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Forget the movement keys in ``keys``; a key the ledger repeats is kept once."""
    kept = ledger.join(keys.select(*MOVEMENT_KEY), MOVEMENT_KEY, "left_anti")
    return kept.select(*MOVEMENT_LEDGER.fieldNames()).distinct()


def backfill_labels(published_movements: DataFrame) -> DataFrame:
    """Fill each NULL label from its measure; labels already present are kept, even if stale."""
    return published_movements.withColumns(
        {label: F.coalesce(F.col(label), one_decimal_label(value)) for label, value in LABELS.items()}
    )


def movement_labels(published_movements: DataFrame) -> DataFrame:
    """row_id with the label of each measure, ignoring the stored labels."""
    return published_movements.select(
        "row_id",
        one_decimal_label("duration").alias("duration_label"),
        one_decimal_label("distance").alias("distance_label"),
        one_decimal_label("speed").alias("speed_label"),
    )


# ---------------------------------------------------------------------------------------------
# Constraints.


def location_breaches(additions: DataFrame) -> DataFrame:
    """Fixes to add that the published table would refuse: no position."""
    return additions.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        F.lit("published_locations").alias("table_name"),
        "fix_id",
        "project_id",
        "animal_id",
        F.lit(None).cast("timestamp_ntz").alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit("geom_null").alias("rule"),
    )


def movement_breaches(additions: DataFrame) -> DataFrame:
    """Movements to add that break a rule of the published table or the ledger, one row per rule.

    Rules: geom_null (a point missing), duration_null, distance_null, speed_null (NOT NULL
    measures), id_too_long (project or animal id over 16 characters, the ledger's limit).
    """
    rules = F.array(
        F.when(
            F.col("start_lon").isNull()
            | F.col("start_lat").isNull()
            | F.col("end_lon").isNull()
            | F.col("end_lat").isNull(),
            F.lit("geom_null"),
        ),
        F.when(F.col("duration").isNull(), F.lit("duration_null")),
        F.when(F.col("distance").isNull(), F.lit("distance_null")),
        F.when(F.col("speed").isNull(), F.lit("speed_null")),
        F.when(
            (F.length("project_id") > ID_MAX_LENGTH) | (F.length("animal_id") > ID_MAX_LENGTH),
            F.lit("id_too_long"),
        ),
    )
    broken = additions.select(
        *MOVEMENT_KEY, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )
    return broken.select(
        F.lit("published_movements").alias("table_name"),
        F.lit(None).cast("long").alias("fix_id"),
        "project_id",
        "animal_id",
        "start_date",
        "end_date",
        "rule",
    )


def accepted_movements(additions: DataFrame) -> DataFrame:
    """Movements to add that break no rule (the complement of :func:`movement_breaches`)."""
    ok = (
        F.col("start_lon").isNotNull()
        & F.col("start_lat").isNotNull()
        & F.col("end_lon").isNotNull()
        & F.col("end_lat").isNotNull()
        & F.col("duration").isNotNull()
        & F.col("distance").isNotNull()
        & F.col("speed").isNotNull()
        & (F.length("project_id") <= ID_MAX_LENGTH)
        & (F.length("animal_id") <= ID_MAX_LENGTH)
    )
    return additions.where(ok)


def accepted_locations(additions: DataFrame) -> DataFrame:
    """Fixes to add that have a position."""
    return additions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


__all__ = [
    "FIX_KEY",
    "accepted_locations",
    "accepted_movements",
    "backfill_labels",
    "delete_locations",
    "delete_movements",
    "empty",
    "location_breaches",
    "max_row_id",
    "movement_breaches",
    "movement_labels",
    "number_rows",
    "refresh_locations",
    "shape_location_rows",
    "shape_movement_rows",
    "track_locations",
    "track_movements",
    "untrack_locations",
    "untrack_movements",
    "update_attribute",
    "update_geometry",
]
