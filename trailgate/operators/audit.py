"""Audit counts and consistency checks over sources, ledgers and published tables.

Counts are per project and use distinct keys, so exact repeated rows count once. Every count is a
partial-then-final hash aggregation; distinct counts first aggregate on (project, key), so a
project holding a large share of all rows does not land in one task. Several counts that read the
same rows are fused into one pass with ``count_if``. Outputs with several sources are built by
stacking per-source rows and summing per project, which also keeps a NULL project as a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.functions.labels import one_decimal_label
from trailgate.operators import changes as C
from trailgate.operators.fence import FenceIndex
from trailgate.schemas import FIX_KEY, MOVEMENT_KEY


def _stack(frames: list[DataFrame], key: list[str], columns: list[str]) -> DataFrame:
    """Union frames that each carry some of ``columns`` and sum them per key (0 when absent)."""
    filled = []
    for f in frames:
        filled.append(
            f.select(
                *key,
                *[
                    (F.col(c) if c in f.columns else F.lit(0)).cast("long").alias(c)
                    for c in columns
                ],
            )
        )
    stacked = reduce(lambda a, b: a.unionByName(b), filled)
    return stacked.groupBy(*key).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def ledger_sizes(location_ledger: DataFrame, movement_ledger: DataFrame) -> DataFrame:
    """Number of keys in each ledger, over all projects."""
    return location_ledger.agg(F.count(F.lit(1)).alias("key_count")).select(
        F.lit("location_ledger").alias("table_name"), "key_count"
    ).unionByName(
        movement_ledger.agg(F.count(F.lit(1)).alias("key_count")).select(
            F.lit("movement_ledger").alias("table_name"), "key_count"
        )
    )


def published_sizes(published_locations: DataFrame, published_movements: DataFrame) -> DataFrame:
    """Row count of each published table, repeated keys included."""
    return published_locations.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("published_locations").alias("table_name"), "row_count"
    ).unionByName(
        published_movements.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("published_movements").alias("table_name"), "row_count"
        )
    )


def published_date_ranges(published_locations: DataFrame, published_movements: DataFrame) -> DataFrame:
    """First and last fix date, and first and last movement start date, of the public copy."""
    return published_locations.agg(
        F.min("fix_date").alias("first"), F.max("fix_date").alias("last")
    ).select(F.lit("published_locations").alias("table_name"), "first", "last").unionByName(
        published_movements.agg(
            F.min("start_date").alias("first"), F.max("start_date").alias("last")
        ).select(F.lit("published_movements").alias("table_name"), "first", "last")
    )


def project_totals(locations: DataFrame, movements: DataFrame) -> DataFrame:
    """Distinct fixes and distinct movements per project found in either table."""
    fixes = C.distinct_fixes(locations.select("project_id", "fix_id")).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("fixes")
    )
    moves = C.distinct_movements(movements.select(*MOVEMENT_KEY)).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("movements")
    )
    return _stack([fixes, moves], ["project_id"], ["fixes", "movements"])


def hidden_fix_counts(locations: DataFrame) -> DataFrame:
    """Distinct hidden fixes (status not NULL, blank included) per project that has any."""
    hidden = C.distinct_fixes(C.visible(locations, False).select("project_id", "fix_id"))
    return hidden.groupBy("project_id").agg(F.count(F.lit(1)).alias("hidden"))


def fix_inside(locations: DataFrame, index: FenceIndex) -> DataFrame:
    """One row per distinct fix with project_id, status, geom, inside and restricted."""
    return C.with_fix_inside(
        C.distinct_fixes(locations.select("fix_id", "project_id", "animal_id", "status", "geom")), index
    )


def movement_inside(movements: DataFrame, index: FenceIndex) -> DataFrame:
    """One row per distinct movement key with distance, geom, inside and restricted."""
    return C.with_movement_inside(
        C.distinct_movements(movements.select(*MOVEMENT_KEY, "distance", "geom")), index
    )


def tracked_fix_inside(locations: DataFrame, index: FenceIndex, ledger: DataFrame) -> DataFrame:
    """As :func:`fix_inside`, with ``_tracked`` set for fix ids in the ledger.

    The ledger is joined to the raw fixes and copies are removed afterwards, on the join's
    output, which is already clustered by fix_id: the fixes are shuffled once, not twice.
    """
    marks = ledger.select("fix_id").withColumn("_tracked", F.lit(True))
    cols = locations.select("fix_id", "project_id", "animal_id", "status", "geom")
    return C.with_fix_inside(cols.join(marks, "fix_id", "left").distinct(), index)


def outside_fix_counts_by_status(locations: DataFrame, index: FenceIndex) -> DataFrame:
    """Distinct fixes outside their project's shape, per project and status (NULL is a group)."""
    out = fix_inside(locations, index).where(F.col("inside") == F.lit(False))
    return out.groupBy("project_id", "status").agg(F.count(F.lit(1)).alias("outside"))


def degenerate_movement_counts(movements: DataFrame) -> DataFrame:
    """Distinct movements with stored distance at most 0, per project that has any."""
    bad = C.distinct_movements(movements.where(F.col("distance") <= 0).select(*MOVEMENT_KEY))
    return bad.groupBy("project_id").agg(F.count(F.lit(1)).alias("degenerate"))


def outside_movement_counts(movements: DataFrame, index: FenceIndex) -> DataFrame:
    """Distinct positive-distance movements not wholly inside their project's shape."""
    out = C.keep_after(movement_inside(C.nondegenerate(movements), index), ~F.col("inside"))
    return out.groupBy("project_id").agg(F.count(F.lit(1)).alias("outside"))


def tracked_fixes_per_animal(locations: DataFrame, ledger: DataFrame, projects: DataFrame) -> DataFrame:
    """Tracked, visible fixes of opted-in projects, per project and animal."""
    fixes = C.distinct_fixes(
        C.tracked(C.opted_in(C.visible(locations), projects), ledger, FIX_KEY).select(
            "project_id", "animal_id", "fix_id"
        )
    )
    return fixes.groupBy("project_id", "animal_id").agg(F.count(F.lit(1)).alias("fixes"))


def tracked_movements_per_animal(movement_ledger: DataFrame) -> DataFrame:
    """Ledger rows per animal id over all projects (equal ids of different projects merge)."""
    return movement_ledger.groupBy("animal_id").agg(F.count(F.lit(1)).alias("movements"))


def reconcile_counts(
    locations: DataFrame,
    movements: DataFrame,
    index: FenceIndex,
    location_ledger: DataFrame,
    movement_ledger: DataFrame,
) -> DataFrame:
    """Source, exclusion and ledger counts per project, with the gap to the expected counts.

    expected_fixes = fixes - hidden - outside_visible; expected_movements = movements -
    degenerate - outside_movements; gaps are tracked minus expected. Ledger fix ids without a
    source fix are counted under a NULL project.
    """
    fx = tracked_fix_inside(locations, index, location_ledger)
    fix_counts = fx.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(F.col("status").isNotNull()).alias("hidden"),
        F.count_if(F.col("status").isNull() & (F.col("inside") == F.lit(False))).alias("outside_visible"),
        F.count_if(F.col("_tracked").isNotNull()).alias("tracked_fixes"),
    )
    orphans = (
        C.orphan_keys(location_ledger, locations, FIX_KEY)
        .agg(F.count(F.lit(1)).alias("tracked_fixes"))
        .where(F.col("tracked_fixes") > 0)
        .select(F.lit(None).cast("string").alias("project_id"), "tracked_fixes")
    )
    mv = movement_inside(movements, index)
    move_counts = mv.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(F.col("distance") <= 0).alias("degenerate"),
        F.count_if((F.col("distance") > 0) & (F.col("inside") == F.lit(False))).alias(
            "outside_movements"
        ),
    )
    ledger_counts = movement_ledger.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tracked_movements")
    )
    cols = [
        "fixes",
        "hidden",
        "outside_visible",
        "tracked_fixes",
        "movements",
        "degenerate",
        "outside_movements",
        "tracked_movements",
    ]
    summed = _stack([fix_counts, orphans, move_counts, ledger_counts], ["project_id"], cols)
    out = summed.withColumn(
        "expected_fixes", F.col("fixes") - F.col("hidden") - F.col("outside_visible")
    ).withColumn(
        "expected_movements", F.col("movements") - F.col("degenerate") - F.col("outside_movements")
    )
    out = out.withColumn("fix_gap", F.col("tracked_fixes") - F.col("expected_fixes")).withColumn(
        "movement_gap", F.col("tracked_movements") - F.col("expected_movements")
    )
    return out.select(
        "project_id",
        "fixes",
        "hidden",
        "outside_visible",
        "tracked_fixes",
        "expected_fixes",
        "fix_gap",
        "movements",
        "degenerate",
        "outside_movements",
        "tracked_movements",
        "expected_movements",
        "movement_gap",
    )


def withholding_breakdown(
    locations: DataFrame, index: FenceIndex, projects: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Why each fix is published, pending or withheld, counted per project and reason.

    The first reason that applies wins: tracked, not_opted_in, hidden, outside,
    unknown_position (no position under a shape), to_add.
    """
    fx = tracked_fix_inside(locations, index, ledger)
    opted = projects.select("project_id").distinct().withColumn("_opted", F.lit(True))
    fx = fx.join(opted, "project_id", "left")
    reason = (
        F.when(F.col("_tracked").isNotNull(), F.lit("tracked"))
        .when(F.col("_opted").isNull(), F.lit("not_opted_in"))
        .when(F.col("status").isNotNull(), F.lit("hidden"))
        .when(F.col("inside") == F.lit(False), F.lit("outside"))
        .when(F.col("restricted") & F.col("geom").isNull(), F.lit("unknown_position"))
        .otherwise(F.lit("to_add"))
    )
    return fx.groupBy("project_id", reason.alias("reason")).agg(F.count(F.lit(1)).alias("fixes"))


def change_set_counts(
    locations: DataFrame,
    locations_to_add: DataFrame,
    locations_to_remove: DataFrame,
    movements_to_add: DataFrame,
    movements_to_remove: DataFrame,
) -> DataFrame:
    """Per project, the size of each change set of a run (removed fixes by their source row)."""
    owners = C.distinct_fixes(locations.select("fix_id", "project_id"))
    removed = locations_to_remove.join(owners, "fix_id", "left")
    parts = [
        locations_to_add.groupBy("project_id").agg(F.count(F.lit(1)).alias("fixes_to_add")),
        removed.groupBy("project_id").agg(F.count(F.lit(1)).alias("fixes_to_remove")),
        movements_to_add.groupBy("project_id").agg(F.count(F.lit(1)).alias("movements_to_add")),
        movements_to_remove.groupBy("project_id").agg(F.count(F.lit(1)).alias("movements_to_remove")),
    ]
    return _stack(
        parts,
        ["project_id"],
        ["fixes_to_add", "fixes_to_remove", "movements_to_add", "movements_to_remove"],
    )


def ledger_target_drift(
    location_ledger: DataFrame,
    movement_ledger: DataFrame,
    published_locations: DataFrame,
    published_movements: DataFrame,
) -> DataFrame:
    """Keys where a ledger and its published table disagree: untracked_row, missing_row or
    repeated_row, with the number of published copies of the key."""

    def drift(ledger: DataFrame, published: DataFrame, key: list[str], table: str) -> DataFrame:
        copies = published.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        marks = ledger.select(*key).withColumn("_in_ledger", F.lit(1))
        both = (
            copies.withColumn("_in_ledger", F.lit(0))
            .unionByName(marks.withColumn("copies", F.lit(0).cast("long")))
            .groupBy(*key)
            .agg(F.sum("copies").alias("copies"), F.max("_in_ledger").alias("_in_ledger"))
        )
        problems = F.filter(
            F.array(
                F.when((F.col("copies") > 0) & (F.col("_in_ledger") == 0), F.lit("untracked_row")),
                F.when((F.col("copies") == 0) & (F.col("_in_ledger") == 1), F.lit("missing_row")),
                F.when(F.col("copies") > 1, F.lit("repeated_row")),
            ),
            lambda p: p.isNotNull(),
        )
        rows = both.select(*key, "copies", F.explode(problems).alias("problem"))
        cols = {
            "fix_id": F.lit(None).cast("long"),
            "project_id": F.lit(None).cast("string"),
            "animal_id": F.lit(None).cast("string"),
            "start_date": F.lit(None).cast("timestamp_ntz"),
            "end_date": F.lit(None).cast("timestamp_ntz"),
        }
        return rows.select(
            F.lit(table).alias("table_name"),
            *[(F.col(c) if c in key else v).alias(c) for c, v in cols.items()],
            "problem",
            F.col("copies").cast("long").alias("copies"),
        )

    return drift(location_ledger, published_locations, FIX_KEY, "published_locations").unionByName(
        drift(movement_ledger, published_movements, MOVEMENT_KEY, "published_movements")
    )


def stale_movement_labels(published_movements: DataFrame) -> DataFrame:
    """Published labels that are present but differ from the label of their measure."""
    pairs = [("duration", "duration_t"), ("distance", "distance_t"), ("speed", "speed_t")]
    checks = F.array(
        *[
            F.struct(
                F.lit(label).alias("column_name"),
                F.col(label).alias("label"),
                one_decimal_label(value).alias("expected"),
            )
            for value, label in pairs
        ]
    )
    rows = published_movements.select(
        "row_id",
        F.explode(
            F.filter(
                checks,
                lambda c: c["label"].isNotNull()
                & (c["expected"].isNull() | (c["label"] != c["expected"])),
            )
        ).alias("c"),
    )
    return rows.select("row_id", "c.column_name", "c.label", "c.expected")


def published_policy_violations(
    published_locations: DataFrame, locations: DataFrame, index: FenceIndex
) -> DataFrame:
    """Published fix rows the current sources forbid: gone, hidden, or outside (source point)."""
    src = locations.select("fix_id", "project_id", "status", "geom").withColumn(
        "_present", F.lit(True)
    )
    # Copies of a source fix are removed after the join (published rows differ by row_id).
    joined = published_locations.select("row_id", "fix_id").join(src, "fix_id", "left").distinct()
    fenced = C.with_fix_inside(joined, index)
    reason = (
        F.when(F.col("_present").isNull(), F.lit("gone"))
        .when(F.col("status").isNotNull(), F.lit("hidden"))
        .when(F.col("inside") == F.lit(False), F.lit("outside"))
    )
    return fenced.select("row_id", "fix_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def tracked_location_details(ledger: DataFrame, locations: DataFrame) -> DataFrame:
    """The source attributes of every tracked fix that still exists."""
    fixes = C.distinct_fixes(C.tracked(locations, ledger, FIX_KEY))
    return fixes.select(
        "project_id",
        "animal_id",
        "fix_id",
        "fix_date",
        F.col("geom.lon").alias("lon"),
        F.col("geom.lat").alias("lat"),
        "status",
    )
