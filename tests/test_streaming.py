"""Streaming publication over several files and a restart."""

import os

from trailgate.operators.tables import accepted_locations, accepted_movements
from trailgate.plans import changes
from trailgate.sources.tables import read_table
from trailgate.streaming.publish import stream_publish_locations, stream_publish_movements


def test_stream_equals_batch_and_survives_restart(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    root = f"{scratch}/root"
    for name in ["boundaries", "projects", "location_ledger", "published_locations"]:
        read_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    locations = read_table(spark, src, "locations")
    # Arrival in an order unrelated to fix dates, in four files, with every row sent twice.
    parts = locations.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    out = f"{scratch}/out"
    for i, part in enumerate(parts[:2]):
        part.unionByName(part).write.parquet(f"{root}/locations.parquet/batch={i}")
    first = stream_publish_locations(spark, root, files_per_batch=1, out=out).count()
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(f"{root}/locations.parquet/batch={i}")
    parts[0].write.parquet(f"{root}/locations.parquet/batch=9")  # a late repeat of old rows
    got = stream_publish_locations(spark, root, files_per_batch=1, out=out)
    want = accepted_locations(changes.locations_to_add(spark, src))
    got_rows = sorted(map(tuple, got.collect()))
    assert got_rows == sorted(map(tuple, want.collect()))
    assert len(got_rows) == len({r[2] for r in got_rows}) > first
    marks = os.listdir(f"{out}/state/_commits")
    assert len([m for m in marks if m.isdigit()]) >= 3


def test_waiting_movements_are_one_batch(spark, data_dir, scratch):
    src, root = f"{data_dir}/sf0.001", f"{scratch}/root"
    for name in ["boundaries", "projects", "movement_ledger", "published_movements"]:
        read_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, src, "movements").repartition(3).write.parquet(f"{root}/movements.parquet")
    got = stream_publish_movements(spark, root, out=f"{scratch}/out")
    want = accepted_movements(changes.movements_to_add(spark, src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len([m for m in os.listdir(f"{scratch}/out/state/_commits") if m.isdigit()]) == 2


def test_waiting_fixes_are_one_batch(spark, data_dir, scratch):
    src, root = f"{data_dir}/sf0.001", f"{scratch}/root"
    for name in ["boundaries", "projects", "location_ledger", "published_locations"]:
        read_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, src, "locations").repartition(3).write.parquet(f"{root}/locations.parquet")
    got = stream_publish_locations(spark, root, out=f"{scratch}/out")
    want = accepted_locations(changes.locations_to_add(spark, src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len([m for m in os.listdir(f"{scratch}/out/state/_commits") if m.isdigit()]) == 2
