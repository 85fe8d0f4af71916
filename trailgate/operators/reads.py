"""Read queries over the published tables: first rows, earliest rows, exports, ad hoc SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgate.functions.geometry import (
    point_geojson,
    point_geometry_struct,
    segment_geojson,
    segment_geometry_struct,
    segment_wkt,
)
from trailgate.functions.timestamps import iso_text
from trailgate.operators.changes import distinct_movements
from trailgate.schemas import MOVEMENT_KEY


def first_published(published: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest row_id (creation order), all columns."""
    return published.orderBy("row_id").limit(n)


def earliest_locations(published_locations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest fixes (ties broken by fix_id, then row_id) with GeoJSON points."""
    top = published_locations.orderBy("fix_date", "fix_id", "row_id").limit(n)
    return top.select("row_id", "fix_date", "fix_id", point_geojson("geom").alias("geojson"))


def earliest_movements(published_movements: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest movements by start date (ties by key, then row_id) as GeoJSON lines."""
    top = published_movements.orderBy(
        "start_date", "project_id", "animal_id", "end_date", "row_id"
    ).limit(n)
    return top.select("row_id", "start_date", segment_geojson("geom").alias("geojson"))


def location_features(published_locations: DataFrame) -> DataFrame:
    """Every published fix as a GeoJSON Feature text, keyed by row_id."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point_geometry_struct("geom").alias("geometry"),
        F.struct(
            "project_id",
            "animal_id",
            "fix_id",
            iso_text("fix_date").alias("fix_date"),
        ).alias("properties"),
    )
    return published_locations.select(
        "row_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def movement_features(published_movements: DataFrame) -> DataFrame:
    """Every published movement as a GeoJSON Feature text with its measures and labels, keyed by row_id.

    JSON has no number for NaN and infinity; such a measure is null.
    """
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c)).alias(c)
    feature = F.struct(
        F.lit("Feature").alias("type"),
        segment_geometry_struct("geom").alias("geometry"),
        F.struct(
            "project_id",
            "animal_id",
            *(iso_text(c).alias(c) for c in ("start_date", "end_date")),
            *(finite(c) for c in ("duration", "distance", "speed")),
            "duration_t",
            "distance_t",
            "speed_t",
        ).alias("properties"),
    )
    return published_movements.select("row_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_features(features: DataFrame, path: str) -> None:
    """Write features as newline-delimited GeoJSON text files (one Feature per line)."""
    features.select("feature").write.mode("errorifexists").text(path)


def movement_wkt(movements: DataFrame) -> DataFrame:
    """Every distinct source movement with its segment as WKT text."""
    return distinct_movements(movements.select(*MOVEMENT_KEY, "geom")).select(
        *MOVEMENT_KEY, segment_wkt("geom").alias("wkt")
    )


# A statement that starts like this can only write through one of the clauses below.
_READ_START = re.compile(r"^\s*(\(\s*)*(SELECT|WITH|VALUES|TABLE|FROM)\b", re.IGNORECASE)
_WRITES = re.compile(r"\b(INSERT\s+(INTO|OVERWRITE)|UPDATE\s|DELETE\s+FROM|MERGE\s+INTO)", re.IGNORECASE)
# Functions that run arbitrary methods of the Java classes on the cluster, or tell where files lie.
_CALLS_JAVA = re.compile(
    r"\b(try_reflect|reflect|java_method|input_file_name|input_file_block_start|input_file_block_length|_metadata)\b", re.IGNORECASE
)
_TEXT = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)


class NotAllowed(ValueError):
    """The statement does more than read the published tables."""


def check_read_only(sql: str) -> None:
    """Raise NotAllowed unless ``sql`` is a single query that calls no Java methods and asks for no
    settings. Spark puts those in place of ``${...}`` before it reads the query, inside texts as well."""
    if "${" in sql:
        raise NotAllowed("references to settings are not allowed")
    bare = _COMMENTS.sub(" ", _TEXT.sub("''", sql)).strip().rstrip(";")
    if ";" in bare or not _READ_START.match(bare) or _WRITES.search(bare) or _CALLS_JAVA.search(bare):
        raise NotAllowed("only single read-only queries are allowed")


def _stored_sources(df: DataFrame) -> set[str]:
    """The stored tables and files that a query reads, in subqueries too."""
    plan = df._jdf.queryExecution().analyzed()
    found, plans = set(), [plan]
    nested = plan.subqueriesAll()
    plans += [nested.apply(i) for i in range(nested.size())]
    for each in plans:
        leaves = each.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                found.add(leaf.relation().location().rootPaths().toString())
            elif leaf.nodeName() not in ("LocalRelation", "OneRowRelation", "Range", "CTERelationRef"):
                found.add(leaf.toString())
    return found


def query_published(
    spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None
) -> DataFrame:
    """Run a read-only query of map users over the published tables and nothing else.

    ``tables`` maps view names to DataFrames; values from users are passed as named parameters
    (``:name`` in the text), never pasted into it. A query that reads any other table, or a file by
    its path, is refused before it runs.
    """
    check_read_only(sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args or {})
    if _stored_sources(result) - set().union(*map(_stored_sources, tables.values())):
        raise NotAllowed("only the published tables can be read")
    return result
