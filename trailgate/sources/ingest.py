"""Validate raw source tables before any publishing: exact repeats, broken rows, key conflicts.

Each ingest reads a table with its declared schema (a missing column or another type fails the
job), drops exact repeated rows, quarantines broken rows with a reason, and quarantines every
version of a key whose rows disagree. Exact copies are collapsed by a hash aggregation with a
map-side combine, so a key copied many times never lands whole in one task; conflicts are then
found with a window over the (already distinct) versions of each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trailgate.functions.geometry import in_range
from trailgate.schemas import FIX_KEY, MOVEMENT_KEY
from trailgate.session import work_dir
from trailgate.sources.tables import read_table


@dataclass
class Ingested:
    """Clean rows, quarantined rows (distinct, with ``copies`` and ``reason``) and counters.

    ``counts`` is filled once ``clean`` or ``quarantine`` has been computed: rows read, exact
    repeats dropped, and distinct rows quarantined.
    """

    clean: DataFrame
    quarantine: DataFrame
    counts: Observation

    def write(self, folder: str, name: str) -> dict:
        """Write clean and quarantined rows under ``folder`` and return the counters."""
        self.clean.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        self.quarantine.write.mode("errorifexists").parquet(f"{folder}/{name}_quarantine.parquet")
        return dict(self.counts.get)


def _versions(raw: DataFrame, key: list[str], broken: Column, name: str) -> tuple[DataFrame, Observation]:
    """Distinct rows with their copy count, a per-row reason and the number of versions per key."""
    counts = Observation(f"{name}_ingest")
    columns = raw.columns
    distinct = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("_broken", broken)
    # Rows without a key are no versions of each other, and any number of them may come at once.
    keyless = F.when(_null_key(key), F.xxhash64(*columns))
    versions = F.count(F.lit(1)).over(Window.partitionBy(*key, keyless))
    tagged = distinct.withColumn("_versions", versions).withColumn(
        "reason",
        F.when(F.col("_broken").isNotNull(), F.col("_broken")).when(
            F.col("_versions") > 1, F.lit("conflicting_copies")
        ),
    )
    tagged = tagged.observe(
        counts,
        F.coalesce(F.sum("copies"), F.lit(0)).alias("read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    return tagged.drop("_broken", "_versions"), counts


def _null_key(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def validate_locations(raw: DataFrame) -> Ingested:
    """Clean fixes, one per fix_id, with the point split into lon and lat."""
    point_ok = F.col("geom").isNull() | (
        F.col("geom.lon").isNotNull() & F.col("geom.lat").isNotNull() & in_range(F.col("geom"))
    )
    broken = F.when(_null_key(["project_id", "animal_id", "fix_id", "fix_date"]), F.lit("null_key")).when(
        ~point_ok, F.lit("coordinate_out_of_range")
    )
    tagged, counts = _versions(raw, FIX_KEY, broken, "locations")
    clean = tagged.where(F.col("reason").isNull()).select(
        "project_id",
        "animal_id",
        "fix_id",
        "fix_date",
        F.col("geom.lon").alias("lon"),
        F.col("geom.lat").alias("lat"),
        "status",
    )
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()), counts)


def validate_movements(raw: DataFrame) -> Ingested:
    """Clean movements, one per key, with the two points split into coordinates."""
    g = F.col("geom")
    a, b = F.try_element_at(g, F.lit(1)), F.try_element_at(g, F.lit(2))
    two_points = (F.size(g) == 2) & a.isNotNull() & b.isNotNull()
    coords = (
        a["lon"].isNotNull()
        & a["lat"].isNotNull()
        & b["lon"].isNotNull()
        & b["lat"].isNotNull()
        & in_range(a)
        & in_range(b)
    )
    geom_ok = g.isNull() | (two_points & F.coalesce(coords, F.lit(False)))
    broken = (
        F.when(_null_key(MOVEMENT_KEY), F.lit("null_key"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
        .when(~geom_ok, F.lit("bad_geometry"))
    )
    tagged, counts = _versions(raw, MOVEMENT_KEY, broken, "movements")
    has = g.isNotNull()
    clean = tagged.where(F.col("reason").isNull()).select(
        *MOVEMENT_KEY,
        "duration",
        "distance",
        "speed",
        F.when(has, a["lon"]).alias("start_lon"),
        F.when(has, a["lat"]).alias("start_lat"),
        F.when(has, b["lon"]).alias("end_lon"),
        F.when(has, b["lat"]).alias("end_lat"),
    )
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()), counts)


def _ring_problem(ring: Column) -> Column:
    n = F.size(ring)
    coords_ok = F.forall(
        ring,
        lambda p: p.isNotNull()
        & p["lon"].isNotNull()
        & p["lat"].isNotNull()
        & in_range(p),
    )
    return (
        F.when(n < 4, F.lit("ring_too_short"))
        .when(F.try_element_at(ring, F.lit(1)) != F.try_element_at(ring, F.lit(-1)), F.lit("ring_not_closed"))
        .when(~coords_ok, F.lit("coordinate_out_of_range"))
    )


@dataclass
class IngestedBoundaries:
    """Per-project summary, merged shapes and quarantined rows of a boundaries table."""

    summary: DataFrame
    merged: DataFrame
    quarantine: DataFrame

    def write(self, folder: str) -> None:
        self.merged.write.mode("errorifexists").parquet(f"{folder}/boundaries.parquet")
        self.quarantine.write.mode("errorifexists").parquet(f"{folder}/boundaries_quarantine.parquet")
        self.summary.write.mode("errorifexists").parquet(f"{folder}/boundaries_report.parquet")


def validate_boundaries(raw: DataFrame) -> IngestedBoundaries:
    """Quarantine rows with an invalid ring and merge the valid rows of each project.

    A ring is invalid with fewer than four points, when its last point differs from its first,
    or with a coordinate out of range. The merged shape of a project holds all parts of its
    non-null shapes; it is NULL when all its valid rows have a NULL shape.
    """
    problems = F.filter(
        F.flatten(F.transform(F.col("shape"), lambda part: F.transform(part, _ring_problem))),
        lambda r: r.isNotNull(),
    )
    checked = raw.withColumn(
        "reason",
        F.when(F.col("project_id").isNull(), F.lit("null_key")).otherwise(
            F.try_element_at(F.coalesce(problems, F.array().cast("array<string>")), F.lit(1))
        ),
    )
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    sized = valid.select(
        "project_id",
        "shape",
        F.coalesce(F.size("shape"), F.lit(0)).alias("n_parts"),
        F.coalesce(
            F.aggregate(F.col("shape"), F.lit(0), lambda acc, part: acc + F.size(part)), F.lit(0)
        ).alias("n_rings"),
        F.coalesce(
            F.aggregate(
                F.col("shape"),
                F.lit(0),
                lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, r: a2 + F.size(r)),
            ),
            F.lit(0),
        ).alias("n_vertices"),
    )
    grouped = sized.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum("n_parts").cast("long").alias("parts"),
        F.sum("n_rings").cast("long").alias("rings"),
        F.sum("n_vertices").cast("long").alias("vertices"),
        F.bool_and(F.col("shape").isNull()).alias("null_shape"),
        F.collect_list("shape").alias("_shapes"),
    )
    merged = grouped.select(
        "project_id",
        F.when(~F.col("null_shape"), F.flatten("_shapes")).alias("shape"),
    )
    summary = grouped.select("project_id", "rows_in", "parts", "rings", "vertices", "null_shape")
    return IngestedBoundaries(summary, merged, checked.where(F.col("reason").isNotNull()))


def _ingest(spark: SparkSession, found: Ingested, name: str) -> DataFrame:
    """Write clean rows, quarantined rows with their reason, and the counters; return the clean rows."""
    folder = work_dir(spark, "ingest")
    counts = found.write(folder, name)
    spark.createDataFrame([counts]).write.parquet(f"{folder}/{name}_counts.parquet")
    return spark.read.schema(found.clean.schema).parquet(f"{folder}/{name}.parquet")


def ingest_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the locations table under ``root`` into a fresh folder; returns the clean fixes."""
    return _ingest(spark, validate_locations(read_table(spark, root, "locations")), "locations")


def ingest_movements(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the movements table under ``root`` into a fresh folder; returns the clean movements."""
    return _ingest(spark, validate_movements(read_table(spark, root, "movements")), "movements")


def ingest_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged, the quarantined and the report rows of the boundaries under ``root`` to a fresh
    folder; returns the report."""
    folder = work_dir(spark, "ingest")
    found = validate_boundaries(read_table(spark, root, "boundaries"))
    found.write(folder)
    return spark.read.schema(found.summary.schema).parquet(f"{folder}/boundaries_report.parquet")
