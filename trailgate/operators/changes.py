"""Change sets of one publishing run, and the filters and joins they are made of.

For fixes, and again for movements:

    remove = tracked keys whose source row is gone, hidden (fixes only) or outside the boundary
    add    = untracked source rows that are opted in, valid and inside the boundary

Removal is deliberately not the negation of addition: it checks neither the opt-in list nor the
distance, so rows of a project that has opted out stay public until they are hidden, deleted or
fall outside their boundary. A fix or movement with NULL geometry under a shape is neither added
nor removed. Fixes of a project without any boundary row publish; its movements do not.

Every operator is a lazy DataFrame; nothing is collected. Keys compare exactly (case, spaces and
microseconds count). Joins with the opt-in list and boundaries are broadcast; joins with ledgers
are shuffled on the key, which is unique, so no key is hot even when one animal or project holds
a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.operators.fence import FenceIndex, with_point_inside, with_segment_inside
from trailgate.schemas import FIX_KEY, MOVEMENT_KEY

# ---------------------------------------------------------------------------------------------
# Filters and joins.


def opted_in(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows whose project_id equals an entry of the opt-in list exactly."""
    return df.join(projects.select("project_id").distinct(), "project_id", "left_semi")


def visible(locations: DataFrame, is_visible: bool = True) -> DataFrame:
    """Fixes with NULL status (visible), or with any other status (hidden; '' counts)."""
    cond = F.col("status").isNull()
    return locations.where(cond if is_visible else ~cond)


def nondegenerate(movements: DataFrame) -> DataFrame:
    """Movements whose stored distance is above zero; NULL distance is dropped."""
    return movements.where(F.col("distance") > 0)


def untracked(df: DataFrame, ledger: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in the ledger."""
    return df.join(ledger.select(*key), key, "left_anti")


def tracked(df: DataFrame, ledger: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is in the ledger (the ledger key is unique, so this keeps row counts)."""
    return df.join(ledger.select(*key), key, "left_semi")


def with_boundary_row(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Rows whose project has at least one boundary row, whatever its shape."""
    return df.join(boundaries.select("project_id").distinct(), "project_id", "left_semi")


def distinct_fixes(locations: DataFrame) -> DataFrame:
    """One row per fix_id.

    Rows sharing a fix_id are copies of one fix, so removing exact repeats leaves one row per
    id. That is a hash aggregation on the row itself, with a map-side combine; keeping the
    first row per id would need a sort-based aggregation, since points and texts cannot sit in
    a hash aggregation buffer.
    """
    return locations.distinct()


def distinct_movements(movements: DataFrame) -> DataFrame:
    """One row per movement key; rows sharing a key are copies, as for fixes."""
    return movements.distinct()


def ledger_with_source(
    ledger: DataFrame, source: DataFrame, key: list[str], columns: list[str]
) -> DataFrame:
    """Every ledger key with the named source columns; ``present`` is false when it has no row.

    The source may hold exact copies of a row. They are removed after the join: its output is
    already clustered on the key, so the de-duplication needs no shuffle of its own, and the
    source is shuffled once instead of twice.
    """
    src = source.select(*key, *[c for c in columns if c not in key]).withColumn(
        "present", F.lit(True)
    )
    joined = ledger.select(*key).join(src, key, "left").distinct()
    return joined.withColumn("present", F.coalesce(F.col("present"), F.lit(False)))


def with_fix_inside(df: DataFrame, index: FenceIndex) -> DataFrame:
    """Add ``inside`` and ``restricted`` for fixes with a ``geom`` point."""
    return with_point_inside(
        df, index, F.col("geom.lon"), F.col("geom.lat"), "inside", restricted="restricted"
    )


def with_movement_inside(df: DataFrame, index: FenceIndex) -> DataFrame:
    """Add ``inside`` and ``restricted`` for movements with a ``geom`` segment."""
    return with_segment_inside(df, index, "geom", "inside", restricted="restricted")


# ---------------------------------------------------------------------------------------------
# Change sets.


def _fix_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "project_id",
        "animal_id",
        "fix_id",
        "fix_date",
        F.col("geom.lat").alias("lat"),
        F.col("geom.lon").alias("lon"),
    )


def movement_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *MOVEMENT_KEY,
        "duration",
        "distance",
        "speed",
        F.try_element_at("geom", F.lit(1))["lon"].alias("start_lon"),
        F.try_element_at("geom", F.lit(1))["lat"].alias("start_lat"),
        F.try_element_at("geom", F.lit(2))["lon"].alias("end_lon"),
        F.try_element_at("geom", F.lit(2))["lat"].alias("end_lat"),
    )


def locations_to_add(
    locations: DataFrame, index: FenceIndex, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    """Fixes to publish now: opted in, visible, untracked and allowed by their boundary.

    Columns: project_id, animal_id, fix_id, fix_date, lat, lon (NULL without a position).
    """
    cand = opted_in(visible(locations), projects)
    # The anti join and the de-duplication both cluster on fix_id, so they share one shuffle;
    # containment runs after them, on untracked fixes only.
    fresh = distinct_fixes(untracked(cand, ledger, FIX_KEY))
    fenced = with_fix_inside(fresh, index)
    return _fix_columns(keep_after(fenced, ~F.col("restricted") | F.col("inside")))


def locations_to_remove(ledger: DataFrame, locations: DataFrame, index: FenceIndex) -> DataFrame:
    """Tracked fix ids whose fix is gone, hidden, or now outside a non-null boundary shape.

    Opt-in is not checked. A fix without a position under a shape stays. Column: fix_id.
    """
    src = locations.select("fix_id", "project_id", "status", "geom")
    both = ledger_with_source(ledger, src, FIX_KEY, ["project_id", "status", "geom"])
    fenced = with_fix_inside(both, index)
    gone = ~F.col("present")
    hidden = F.col("status").isNotNull()
    outside = F.col("restricted") & (F.col("inside") == F.lit(False))
    return fenced.where(gone | hidden | F.coalesce(outside, F.lit(False))).select("fix_id")


def unpublished_locations(locations: DataFrame, ledger: DataFrame, projects: DataFrame) -> DataFrame:
    """Visible, untracked fixes of opted-in projects, before any boundary test, one per fix_id.

    Columns: project_id, animal_id, fix_id, fix_date, lon, lat, status.
    """
    cand = distinct_fixes(untracked(opted_in(visible(locations), projects), ledger, FIX_KEY))
    return cand.select(
        "project_id",
        "animal_id",
        "fix_id",
        "fix_date",
        F.col("geom.lon").alias("lon"),
        F.col("geom.lat").alias("lat"),
        "status",
    )


def keep_after(computed: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, tested on columns as computed.

    A plain filter is moved below the steps that compute its columns, with a copy of their expressions
    for every mention; an exploded one-element array stays where it is.
    """
    return computed.withColumn("_keep", F.explode(F.array(condition))).where("_keep").drop("_keep")


def corrected_locations(published: DataFrame, locations: DataFrame, index: FenceIndex, projects: DataFrame) -> DataFrame:
    """Published rows whose fix has other values in the source now, with these values.

    Only fixes that may be published now count: opted in, visible, with a position, and allowed by their
    boundary, which is tested for changed fixes alone. Columns: row_id, fix_id, project_id, animal_id, fix_date,
    lon, lat.
    """
    values = {"project_id": "project_id", "animal_id": "animal_id", "fix_date": "fix_date", "lon": "geom.lon", "lat": "geom.lat"}
    old = published.select("row_id", *FIX_KEY, *(F.col(c).alias(f"old_{name}") for name, c in values.items()))
    now = opted_in(visible(locations), projects).where("geom.lon IS NOT NULL AND geom.lat IS NOT NULL")
    both = old.join(now.select(*FIX_KEY, "project_id", "animal_id", "fix_date", "geom"), FIX_KEY)
    same = F.lit(True)
    for name, column in values.items():
        same = same & F.col(column).eqNullSafe(F.col(f"old_{name}"))
    changed = both.where(~same).select("row_id", *FIX_KEY, "project_id", "animal_id", "fix_date", "geom").distinct()
    allowed = keep_after(with_fix_inside(changed, index), ~F.col("restricted") | F.col("inside"))
    return allowed.select("row_id", *FIX_KEY, *(F.col(c).alias(name) for name, c in values.items()))


def movements_to_add(
    movements: DataFrame,
    index: FenceIndex,
    boundaries: DataFrame,
    ledger: DataFrame,
    projects: DataFrame,
) -> DataFrame:
    """Movements to publish now: opted in, positive distance, untracked, with a boundary row,
    and either unrestricted (all its shapes NULL) or wholly inside.

    Columns: the key, duration, distance, speed, start_lon, start_lat, end_lon, end_lat.
    """
    cand = with_boundary_row(opted_in(nondegenerate(movements), projects), boundaries)
    fresh = distinct_movements(untracked(cand, ledger, MOVEMENT_KEY))
    fenced = with_movement_inside(fresh, index)
    return movement_columns(keep_after(fenced, ~F.col("restricted") | F.col("inside")))


def movements_to_remove(ledger: DataFrame, movements: DataFrame, index: FenceIndex) -> DataFrame:
    """Tracked movement keys whose movement is gone or no longer wholly inside its shape.

    Opt-in, distance and fix status are not checked. Columns: the movement key.
    """
    src = movements.select(*MOVEMENT_KEY, "geom")
    both = ledger_with_source(ledger, src, MOVEMENT_KEY, ["geom"])
    fenced = with_movement_inside(both, index)
    gone = ~F.col("present")
    outside = F.col("restricted") & (F.col("inside") == F.lit(False))
    return keep_after(fenced, gone | F.coalesce(outside, F.lit(False))).select(*MOVEMENT_KEY)


def orphan_keys(ledger: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Ledger keys with no source row at all."""
    return ledger.select(*key).join(source.select(*key), key, "left_anti")
