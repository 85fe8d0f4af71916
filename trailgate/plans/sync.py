"""One incremental publishing run: withdraw, publish, backfill labels, switch readers.

All four change sets come from one snapshot of the sources and the current state. The next
published tables and ledgers, and the additions refused for breaking a rule, are written to a new
version folder; the version is committed only when all of them are complete. Row counts for the
run summary are gathered with ``Observation`` while the tables are written, so no table is read
twice for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailgate.operators import tables as T
from trailgate.plans.maintenance import create_missing_tables
from trailgate.plans.publish import (
    ChangeSets,
    appended_locations,
    appended_movements,
    refused_additions,
)
from trailgate.plans.snapshot import Snapshot
from trailgate.plans.state import StateStore, write_table
from trailgate.schemas import (
    FIX_KEY,
    LOCATION_LEDGER,
    MOVEMENT_KEY,
    MOVEMENT_LEDGER,
    PUBLISHED_LOCATIONS,
    PUBLISHED_MOVEMENTS,
    STATE_TABLES,
)
from trailgate.session import work_dir
from trailgate.sources.tables import table_path

SUMMARY_SCHEMA = "table_name string, removed bigint, added bigint, labels_filled bigint, rows_after bigint"


def _flag_removed(current: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    marks = keys.select(*key).withColumn("_removed", F.lit(True))
    return current.join(marks, key, "left").withColumn(
        "_removed", F.coalesce(F.col("_removed"), F.lit(False))
    )


def _observe_next(
    name: str, current: DataFrame, keys: DataFrame, key: list[str], appended: DataFrame, columns: list[str]
) -> tuple[DataFrame, Observation, Observation]:
    before = Observation(f"{name}_before")
    after = Observation(f"{name}_after")
    flagged = _flag_removed(current, keys, key).observe(
        before, F.count_if(F.col("_removed")).alias("removed")
    )
    kept = flagged.where(~F.col("_removed")).select(*columns).withColumn("_added", F.lit(False))
    grown = kept.unionByName(appended.select(*columns).withColumn("_added", F.lit(True)))
    grown = grown.observe(
        after,
        F.count_if(F.col("_added")).alias("added"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    return grown, before, after


def sync(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    initial_state_root: str | None = None,
) -> DataFrame:
    """Run one incremental sync and return its summary (one row per state table).

    Sources are read from ``source_root``. The current state is the last committed version
    under ``state_root``; before the first commit it is read from ``initial_state_root`` (or is
    empty). The next state is committed under ``state_root``. If another run commits first, this one raises
    StaleState and changes nothing.
    """
    store = StateStore(spark, state_root)
    if store.current() is None and initial_state_root is not None:
        store.adopt(initial_state_root)
    create_missing_tables(store)
    base = store.open()
    snap = Snapshot(spark, source_root, base.read_all())
    changes = ChangeSets.of(snap, persist=True)
    folder = store.new_version()
    try:
        summary = _write_next_state(snap, changes, folder)
    finally:
        changes.unpersist()
    store.commit({t: table_path(folder, t) for t in STATE_TABLES}, base)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _write_next_state(snap: Snapshot, c: ChangeSets, folder: str) -> list[tuple]:
    loc_accepted = T.accepted_locations(c.locations_to_add)
    mov_accepted = T.accepted_movements(c.movements_to_add)

    pub_l, pl_before, pl_after = _observe_next(
        "published_locations",
        snap.published_locations,
        c.locations_to_remove,
        FIX_KEY,
        appended_locations(snap.published_locations, c),
        PUBLISHED_LOCATIONS.fieldNames(),
    )
    write_table(pub_l.drop("_added"), folder, "published_locations")

    pub_m, pm_before, pm_after = _observe_next(
        "published_movements",
        snap.published_movements,
        c.movements_to_remove,
        MOVEMENT_KEY,
        appended_movements(snap.published_movements, c),
        PUBLISHED_MOVEMENTS.fieldNames(),
    )
    labels = Observation("labels")
    missing = F.col("duration_t").isNull() | F.col("distance_t").isNull() | F.col("speed_t").isNull()
    pub_m = pub_m.observe(labels, F.count_if(missing).alias("labels_filled"))
    write_table(T.backfill_labels(pub_m).drop("_added"), folder, "published_movements")

    led_l, ll_before, ll_after = _observe_next(
        "location_ledger",
        snap.location_ledger,
        c.locations_to_remove,
        FIX_KEY,
        loc_accepted.select(*FIX_KEY),
        LOCATION_LEDGER.fieldNames(),
    )
    write_table(led_l.drop("_added"), folder, "location_ledger")

    led_m, lm_before, lm_after = _observe_next(
        "movement_ledger",
        snap.movement_ledger.distinct(),
        c.movements_to_remove,
        MOVEMENT_KEY,
        mov_accepted.select(*MOVEMENT_KEY),
        MOVEMENT_LEDGER.fieldNames(),
    )
    write_table(led_m.drop("_added"), folder, "movement_ledger")

    write_table(refused_additions(c), folder, "refused_additions")

    def row(table, before, after, filled=0):
        a = after.get
        return (table, before.get["removed"], a["added"], filled, a["rows_after"])

    return [
        row("published_locations", pl_before, pl_after),
        row("published_movements", pm_before, pm_after, labels.get["labels_filled"]),
        row("location_ledger", ll_before, ll_after),
        row("movement_ledger", lm_before, lm_after),
    ]


def sync_run(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run over the tables under ``root``, its current state included.

    The next state is written to a fresh state folder below the session's checkpoint folder;
    the summary of what changed is returned.
    """
    return sync(spark, root, work_dir(spark, "sync"), initial_state_root=root)
