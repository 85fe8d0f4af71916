"""Scan the source and state tables with their declared schemas.

A table is a Parquet dataset named ``<root>/<name>.parquet``. The schema stored in the files is
checked against the declared one before any row is read, so a missing column or a changed type
fails the job at once instead of turning into silent NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailgate.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with the declared type."""
    have = _shape(found)
    problems = []
    for column, kind in _shape(declared).items():
        if column not in have:
            problems.append(f"missing column {column}")
        elif have[column] != kind:
            problems.append(f"column {column} is {have[column]}, declared {kind}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_path(spark: SparkSession, path: str | list[str], schema: StructType, name: str = "") -> DataFrame:
    """Read Parquet at one or more paths with ``schema`` after checking the stored schema against it."""
    paths = [path] if isinstance(path, str) else path
    stored = spark.read.parquet(*paths).schema
    check_schema(stored, schema, name or paths[0])
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the declared tables from ``root``."""
    return read_path(spark, table_path(root, name), TABLES[name], name)


class SourceTables:
    """Lazily read tables of one root folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
