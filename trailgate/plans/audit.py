"""Audit and preview jobs over the tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators import audit as A
from trailgate.operators import changes as C
from trailgate.operators.fence import with_point_inside
from trailgate.plans.snapshot import Snapshot
from trailgate.schemas import FIX_KEY, MOVEMENT_KEY
from pyspark.sql import functions as F


def ledger_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by each ledger."""
    s = Snapshot(spark, root)
    return A.ledger_sizes(s.location_ledger, s.movement_ledger)


def project_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fixes and movements per project in the source."""
    s = Snapshot(spark, root)
    return A.project_totals(s.locations, s.movements)


def hidden_fix_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hidden fixes per project."""
    return A.hidden_fix_counts(Snapshot(spark, root).locations)


def outside_fix_counts_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Fixes outside their boundary, per project and status."""
    s = Snapshot(spark, root)
    return A.outside_fix_counts_by_status(s.locations, s.fence)


def degenerate_movement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movements with stored distance at most zero, per project."""
    return A.degenerate_movement_counts(Snapshot(spark, root).movements)


def outside_movement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive-distance movements not wholly inside their boundary, per project."""
    s = Snapshot(spark, root)
    return A.outside_movement_counts(s.movements, s.fence)


def tracked_fixes_per_animal(spark: SparkSession, root: str) -> DataFrame:
    """Tracked visible fixes per animal of opted-in projects."""
    s = Snapshot(spark, root)
    return A.tracked_fixes_per_animal(s.locations, s.location_ledger, s.projects)


def tracked_movements_per_animal(spark: SparkSession, root: str) -> DataFrame:
    """Tracked movements per animal id over all projects."""
    return A.tracked_movements_per_animal(Snapshot(spark, root).movement_ledger)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source, exclusion and ledger counts side by side, with the gaps."""
    s = Snapshot(spark, root)
    return A.reconcile_counts(s.locations, s.movements, s.fence, s.location_ledger, s.movement_ledger)


def withholding_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Why each fix is published, pending or withheld, per project."""
    s = Snapshot(spark, root)
    return A.withholding_breakdown(s.locations, s.fence, s.projects, s.location_ledger)


def change_set_counts(spark: SparkSession, root: str) -> DataFrame:
    """Preview of one run: the size of each change set per project."""
    s = Snapshot(spark, root)
    return A.change_set_counts(
        s.locations,
        s.locations_to_add(),
        s.locations_to_remove(),
        s.movements_to_add(),
        s.movements_to_remove(),
    )


def published_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each published table."""
    s = Snapshot(spark, root)
    return A.published_sizes(s.published_locations, s.published_movements)


def published_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges of the published fixes and movement starts."""
    s = Snapshot(spark, root)
    return A.published_date_ranges(s.published_locations, s.published_movements)


def orphan_location_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ledger fix ids without a source fix."""
    s = Snapshot(spark, root)
    return C.orphan_keys(s.location_ledger, s.locations, FIX_KEY)


def orphan_movement_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ledger movement keys without a source movement."""
    s = Snapshot(spark, root)
    return C.orphan_keys(s.movement_ledger, s.movements, MOVEMENT_KEY)


def ledger_target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where ledgers and published tables disagree."""
    s = Snapshot(spark, root)
    return A.ledger_target_drift(
        s.location_ledger, s.movement_ledger, s.published_locations, s.published_movements
    )


def stale_movement_labels(spark: SparkSession, root: str) -> DataFrame:
    """Published labels that no longer match their measure."""
    return A.stale_movement_labels(Snapshot(spark, root).published_movements)


def published_policy_violations(spark: SparkSession, root: str) -> DataFrame:
    """Published fix rows that current sources no longer allow."""
    s = Snapshot(spark, root)
    return A.published_policy_violations(s.published_locations, s.locations, s.fence)


def tracked_location_details(spark: SparkSession, root: str) -> DataFrame:
    """Source attributes of the tracked fixes."""
    s = Snapshot(spark, root)
    return A.tracked_location_details(s.location_ledger, s.locations)


def geofence_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fix flagged inside, outside or unknown."""
    s = Snapshot(spark, root)
    fixes = C.distinct_fixes(s.locations.select("fix_id", "project_id", "geom"))
    return with_point_inside(fixes, s.fence, F.col("geom.lon"), F.col("geom.lat")).select(
        "fix_id", "project_id", "inside"
    )


def geofence_movements(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct movement flagged wholly inside, not, or unknown."""
    s = Snapshot(spark, root)
    return A.movement_inside(s.movements, s.fence).select(*MOVEMENT_KEY, "inside")
