"""One consistent read of the source and state tables, with the fence index built once.

All change sets of a run come from the same snapshot, so nothing removed can be re-added in the
same run and every derived count agrees with the others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators import changes
from trailgate.operators.fence import FenceIndex, build_fence_index
from trailgate.sources.tables import SourceTables, table_path

# Fence indexes built in this process, keyed by the boundaries files they were built from (path,
# sizes and modification times), so that jobs of one session share one index until a file changes.
_FENCES: dict[tuple, FenceIndex] = {}


def _files_signature(spark: SparkSession, path: str) -> tuple | None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    files = fs.listFiles(jpath, True)
    parts = []
    while files.hasNext():
        f = files.next()
        parts.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return (spark.sparkContext.applicationId, path, tuple(sorted(parts)))


def fence_for(spark: SparkSession, root: str) -> FenceIndex:
    """The fence index of the boundaries table under ``root``, built once per file version."""
    key = _files_signature(spark, table_path(root, "boundaries"))
    if key is not None and key in _FENCES:
        return _FENCES[key]
    from trailgate.sources.tables import read_table

    index = build_fence_index(read_table(spark, root, "boundaries"))
    if key is not None:
        _FENCES[key] = index
    return index


class Snapshot:
    """Tables of one root folder plus the derived fence index and change sets."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables = SourceTables(spark, root)
        self._override = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self._override:
            return self._override[name]
        return getattr(self._tables, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def fence(self) -> FenceIndex:
        if "boundaries" in self._override:
            return build_fence_index(self._override["boundaries"])
        return fence_for(self.spark, self.root)

    def locations_to_add(self) -> DataFrame:
        return changes.locations_to_add(
            self.locations, self.fence, self.location_ledger, self.projects
        )

    def locations_to_remove(self) -> DataFrame:
        return changes.locations_to_remove(self.location_ledger, self.locations, self.fence)

    def movements_to_add(self) -> DataFrame:
        settled = self.movement_ledger
        if "withheld_movements" in self._override:
            settled = settled.unionByName(self._override["withheld_movements"])
        return changes.movements_to_add(self.movements, self.fence, self.boundaries, settled, self.projects)

    def movements_to_remove(self) -> DataFrame:
        return changes.movements_to_remove(self.movement_ledger, self.movements, self.fence)
