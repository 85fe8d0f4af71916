"""The next state of the published tables and ledgers after one incremental run.

``next_state`` derives all four tables from one snapshot: removals first (all copies of a
removed key), then additions that break no rule of the published tables, numbered after the
largest existing row id in key order, then missing movement labels. Additions whose key already
has a published row are tracked but not appended again, so a rerun after a stop between the two
writes repairs the ledger instead of duplicating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators import tables as T
from trailgate.plans.snapshot import Snapshot
from trailgate.schemas import (
    FIX_KEY,
    LOCATION_LEDGER,
    MOVEMENT_KEY,
    MOVEMENT_LEDGER,
    PUBLISHED_LOCATIONS,
    PUBLISHED_MOVEMENTS,
)
from trailgate.session import written


@dataclass
class ChangeSets:
    locations_to_add: DataFrame
    locations_to_remove: DataFrame
    movements_to_add: DataFrame
    movements_to_remove: DataFrame

    @classmethod
    def of(cls, s: Snapshot, persist: bool = False) -> "ChangeSets":
        sets = [s.locations_to_add(), s.locations_to_remove(), s.movements_to_add(), s.movements_to_remove()]
        if persist:
            # Each set feeds a table, a ledger and a count; compute it once.
            sets = [d.persist() for d in sets]
        return cls(*sets)

    def unpersist(self) -> None:
        for d in (self.locations_to_add, self.locations_to_remove, self.movements_to_add, self.movements_to_remove):
            d.unpersist()


def refused_additions(c: ChangeSets) -> DataFrame:
    """Additions that break a rule of the published tables, one row per rule."""
    return T.location_breaches(c.locations_to_add).unionByName(
        T.movement_breaches(c.movements_to_add)
    )


def appended_locations(published: DataFrame, c: ChangeSets) -> DataFrame:
    """Rows to append to published_locations, with row ids after the current largest."""
    fresh = T.accepted_locations(c.locations_to_add).join(
        published.select(*FIX_KEY), FIX_KEY, "left_anti"
    )
    rows = T.number_rows(T.shape_location_rows(fresh), FIX_KEY, T.max_row_id(published) + 1)
    return rows.select(*PUBLISHED_LOCATIONS.fieldNames())


def appended_movements(published: DataFrame, c: ChangeSets) -> DataFrame:
    """Rows to append to published_movements, numbered in key order, labels still NULL."""
    fresh = T.accepted_movements(c.movements_to_add).join(
        published.select(*MOVEMENT_KEY), MOVEMENT_KEY, "left_anti"
    )
    rows = T.number_rows(T.shape_movement_rows(fresh), MOVEMENT_KEY, T.max_row_id(published) + 1)
    return rows.select(*PUBLISHED_MOVEMENTS.fieldNames())


def next_published_locations_of(s: Snapshot, c: ChangeSets) -> DataFrame:
    kept = T.delete_locations(s.published_locations, c.locations_to_remove)
    return kept.unionByName(appended_locations(s.published_locations, c))


def next_published_movements_of(s: Snapshot, c: ChangeSets) -> DataFrame:
    kept = T.delete_movements(s.published_movements, c.movements_to_remove)
    return T.backfill_labels(kept.unionByName(appended_movements(s.published_movements, c)))


def next_location_ledger_of(s: Snapshot, c: ChangeSets) -> DataFrame:
    kept = T.untrack_locations(s.location_ledger, c.locations_to_remove)
    return T.track_locations(kept, T.accepted_locations(c.locations_to_add))


def next_movement_ledger_of(s: Snapshot, c: ChangeSets) -> DataFrame:
    kept = T.untrack_movements(s.movement_ledger, c.movements_to_remove)
    return T.track_movements(kept, T.accepted_movements(c.movements_to_add))


# Jobs over a root folder holding the source tables and the current state.


def next_published_locations(spark: SparkSession, root: str) -> DataFrame:
    """The published fixes table as it stands after one incremental run."""
    s = Snapshot(spark, root)
    return written(next_published_locations_of(s, ChangeSets.of(s)), "published_locations")


def next_published_movements(spark: SparkSession, root: str) -> DataFrame:
    """The published movements after one run, with missing labels filled."""
    s = Snapshot(spark, root)
    return written(next_published_movements_of(s, ChangeSets.of(s)), "published_movements")


def next_location_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of published fix ids after one run."""
    s = Snapshot(spark, root)
    return written(next_location_ledger_of(s, ChangeSets.of(s)), "location_ledger")


def next_movement_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of published movement keys after one run."""
    s = Snapshot(spark, root)
    return written(next_movement_ledger_of(s, ChangeSets.of(s)), "movement_ledger")


def constraint_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Additions of a run that the published tables would refuse, with the rule broken."""
    s = Snapshot(spark, root)
    return refused_additions(ChangeSets.of(s))


def backfill_movement_labels(spark: SparkSession, root: str) -> DataFrame:
    """published_movements with its missing labels filled."""
    return written(T.backfill_labels(Snapshot(spark, root).published_movements), "published_movements")


def movement_labels(spark: SparkSession, root: str) -> DataFrame:
    """The one-decimal labels of every published movement's measures."""
    return T.movement_labels(Snapshot(spark, root).published_movements)


def _no_state(spark: SparkSession, root: str) -> Snapshot:
    empty = {
        "location_ledger": T.empty(spark, Snapshot(spark, root).location_ledger.schema),
        "movement_ledger": T.empty(spark, Snapshot(spark, root).movement_ledger.schema),
        "published_locations": T.empty(spark, PUBLISHED_LOCATIONS),
        "published_movements": T.empty(spark, PUBLISHED_MOVEMENTS),
    }
    return Snapshot(spark, root, empty)


def rebuild_published_locations(spark: SparkSession, root: str) -> DataFrame:
    """Published fixes built from scratch, as a first run with empty state would."""
    s = _no_state(spark, root)
    table = written(appended_locations(s.published_locations, ChangeSets.of(s)), "published_locations")
    written(table.select(*LOCATION_LEDGER.fieldNames()), "location_ledger")
    return table


def rebuild_published_movements(spark: SparkSession, root: str) -> DataFrame:
    """Published movements built from scratch, labels filled."""
    s = _no_state(spark, root)
    rows = T.backfill_labels(appended_movements(s.published_movements, ChangeSets.of(s)))
    table = written(rows, "published_movements")
    written(table.select(*MOVEMENT_LEDGER.fieldNames()), "movement_ledger")
    return table

