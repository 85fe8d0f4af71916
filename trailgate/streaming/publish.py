"""Publish and withdraw continuously as rows arrive, instead of once a day.

A source table is read as a stream of appended files. Every micro-batch is applied to the last version of
a state store, the same that the daily run uses: the batch goes through the change sets of the daily run,
and its effect is committed together with the number of the batch. A batch delivered again
after a restart is recognised by that number. If the daily run or another stream commits first, the batch is
applied again to the new version. So both can run side by side, nothing is published twice, and readers see a
batch whole or not at all.

Rows are never dropped for a late date. Published batches are appended; a batch that withdraws something
rewrites both tables it withdraws from, and one that changes nothing commits nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgate.operators import changes as C
from trailgate.operators import tables as T
from trailgate.operators.fence import build_fence_index
from trailgate.plans.state import StateStore, Version
from trailgate.schemas import (
    FIX_KEY,
    LOCATIONS,
    LOCATION_CHANGES,
    MOVEMENT_KEY,
    MOVEMENTS,
    PUBLISHED_LOCATIONS,
    PUBLISHED_MOVEMENTS,
)
from trailgate.session import work_dir
from trailgate.sources.tables import read_table, table_path

Batches = Callable[[DataFrame, int], None]


def _each_batch(store: StateStore, stream: str, apply: Callable[[DataFrame, Version, dict[str, int]], None]) -> Batches:
    """A sink that applies every batch once, whatever is delivered again or committed in between."""

    def sink(batch: DataFrame, number: int) -> None:
        def change(version: Version) -> None:
            if version.streams.get(stream, -1) < number:
                apply(batch, version, {stream: number})

        store.retry(change)

    return sink


def _known(ledger: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The ledger's keys among those of a batch, so that only a small table meets the batch's rows."""
    return ledger.select(*key).join(batch.select(*key), key, "left_semi")


def publish_locations(store: StateStore, boundaries: DataFrame, projects: DataFrame, stream: str = "locations") -> Batches:
    """Sink for arriving fixes: each that may be published is, once, and is tracked."""
    fence = build_fence_index(boundaries)

    def apply(batch: DataFrame, version: Version, progress: dict[str, int]) -> None:
        known = _known(version.read("location_ledger"), batch, FIX_KEY)
        rows = T.accepted_locations(C.locations_to_add(batch, fence, known, projects)).persist()
        try:
            if rows.isEmpty():
                return
            first = T.max_row_id(version.read("published_locations")) + 1
            numbered = T.number_rows(T.shape_location_rows(rows), FIX_KEY, first)
            published = numbered.select(*PUBLISHED_LOCATIONS.fieldNames())
            store.append({"published_locations": published, "location_ledger": rows.select(*FIX_KEY)}, version, progress)
        finally:
            rows.unpersist()

    return _each_batch(store, stream, apply)


def publish_movements(store: StateStore, boundaries: DataFrame, projects: DataFrame, stream: str = "movements") -> Batches:
    """Sink for arriving movements: each that may be published is, once, with its labels, and is tracked."""
    fence = build_fence_index(boundaries)

    def apply(batch: DataFrame, version: Version, progress: dict[str, int]) -> None:
        settled = version.read("movement_ledger").unionByName(version.read("withheld_movements"))
        known = _known(settled, batch, MOVEMENT_KEY)
        rows = T.accepted_movements(C.movements_to_add(batch, fence, boundaries, known, projects)).persist()
        try:
            if rows.isEmpty():
                return
            first = T.max_row_id(version.read("published_movements")) + 1
            numbered = T.number_rows(T.shape_movement_rows(rows), MOVEMENT_KEY, first)
            published = T.backfill_labels(numbered.select(*PUBLISHED_MOVEMENTS.fieldNames()))
            store.append({"published_movements": published, "movement_ledger": rows.select(*MOVEMENT_KEY)}, version, progress)
        finally:
            rows.unpersist()

    return _each_batch(store, stream, apply)


def withdraw_locations(store: StateStore, boundaries: DataFrame, stream: str = "location_changes") -> Batches:
    """Sink for a change feed: a tracked fix that a change deletes, hides or moves outside is withdrawn.

    A later change that shows the fix again undoes nothing, whenever it arrives; publishing it again is left
    to the publishing jobs.
    """
    fence = build_fence_index(boundaries)

    def apply(batch: DataFrame, version: Version, progress: dict[str, int]) -> None:
        fenced = C.with_fix_inside(batch, fence)
        outside = F.coalesce(F.col("inside") == F.lit(False), F.lit(False))
        withdrawing = fenced.where((F.col("op") == "D") | F.col("status").isNotNull() | outside)
        ledger = version.read("location_ledger")
        withdrawn = _known(ledger, withdrawing, FIX_KEY).persist()
        try:
            if withdrawn.isEmpty():
                return
            left = T.delete_locations(version.read("published_locations"), withdrawn)
            store.replace(
                {"published_locations": left, "location_ledger": T.untrack_locations(ledger, withdrawn)}, version, progress
            )
        finally:
            withdrawn.unpersist()

    return _each_batch(store, stream, apply)


def run_stream(arriving: DataFrame, sink: Batches, checkpoint: str, until_caught_up: bool = True):
    """Start a stream; with ``until_caught_up`` process what exists, then stop."""
    writer = arriving.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def source_stream(spark: SparkSession, root: str, name: str, schema, files_per_batch: int | None) -> DataFrame:
    """Stream of the rows of table ``name`` under ``root``; files added to it are new rows.

    The table is either a folder ``<name>.parquet`` of part files or a single file of that name. Without
    ``files_per_batch`` a batch holds every file that has arrived since the last one.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _store(spark: SparkSession, root: str, out: str, names: list[str]) -> StateStore:
    """The state below ``out``; the first run starts it with the tables under ``root``."""
    store = StateStore(spark, f"{out}/state")
    if store.current() is None:
        store.adopt(root, names)
    return store


def stream_publish_locations(spark: SparkSession, root: str, files_per_batch: int | None = None, out: str | None = None) -> DataFrame:
    """Publish the fixes under ``root`` as a stream, then return every fix it published.

    ``out`` holds the stream's checkpoint and the state it publishes to; running again with the
    same ``out`` continues where the last run stopped. All fixes that wait are one batch unless
    ``files_per_batch`` is given, as each batch sends the boundaries to every task again.
    """
    out = out or work_dir(spark, "stream_locations")
    store = _store(spark, root, out, ["published_locations", "location_ledger"])
    sink = publish_locations(store, read_table(spark, root, "boundaries"), read_table(spark, root, "projects"))
    run_stream(source_stream(spark, root, "locations", LOCATIONS, files_per_batch), sink, f"{out}/checkpoint")
    before = T.max_row_id(read_table(spark, root, "published_locations"))
    rows = store.read("published_locations").where(F.col("row_id") > before)
    return rows.select(
        "project_id", "animal_id", "fix_id", "fix_date", F.col("geom.lat").alias("lat"), F.col("geom.lon").alias("lon")
    )


def stream_publish_movements(spark: SparkSession, root: str, files_per_batch: int | None = None, out: str | None = None) -> DataFrame:
    """Publish the movements under ``root`` as a stream, then return every movement it published, with the
    measures of the source.

    ``out`` works as for :func:`stream_publish_locations`. All movements that wait are one batch unless
    ``files_per_batch`` is given, as each batch sends the boundaries to every task again.
    """
    out = out or work_dir(spark, "stream_movements")
    store = _store(spark, root, out, ["published_movements", "movement_ledger"])
    sink = publish_movements(store, read_table(spark, root, "boundaries"), read_table(spark, root, "projects"))
    run_stream(source_stream(spark, root, "movements", MOVEMENTS, files_per_batch), sink, f"{out}/checkpoint")
    before = T.max_row_id(read_table(spark, root, "published_movements"))
    keys = store.read("published_movements").where(F.col("row_id") > before).select(*MOVEMENT_KEY)
    published = read_table(spark, root, "movements").join(keys, MOVEMENT_KEY, "left_semi")
    return C.movement_columns(C.distinct_movements(published))


def stream_withdraw_locations(spark: SparkSession, root: str, files_per_batch: int | None = None, out: str | None = None) -> DataFrame:
    """Apply the change feed under ``root`` as a stream, then return every fix id it withdrew.

    ``out`` works as for :func:`stream_publish_locations`. All changes that wait are one batch unless
    ``files_per_batch`` is given, as each batch rewrites the published fixes and their ledger.
    """
    out = out or work_dir(spark, "stream_withdrawals")
    store = _store(spark, root, out, ["published_locations", "location_ledger"])
    sink = withdraw_locations(store, read_table(spark, root, "boundaries"))
    run_stream(source_stream(spark, root, "location_changes", LOCATION_CHANGES, files_per_batch), sink, f"{out}/checkpoint")
    return C.untracked(read_table(spark, root, "location_ledger"), store.read("location_ledger"), FIX_KEY)
