"""Public queries read published tables only; repeated keys and boundary rows do no harm."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trailgate.operators import fence, reads, tables
from trailgate.plans import changes, publish
from trailgate.plans.snapshot import Snapshot
from trailgate.schemas import BOUNDARIES, MOVEMENT_LEDGER


@pytest.fixture()
def published(spark, data_dir):
    s = Snapshot(spark, f"{data_dir}/sf0.001")
    return {"published_locations": s.published_locations, "published_movements": s.published_movements}


@pytest.mark.parametrize(
    "sql",
    [
        "select count(*) from parquet.`{root}/locations.parquet`",
        "select (select count(*) from parquet.`{root}/locations.parquet`) from published_locations",
        "with x as (select * from parquet.`{root}/locations.parquet`) select * from x",
        "select reflect('java.lang.System', 'getProperty', 'user.home')",
        "select `java_method`('java.lang.System', 'getProperty', 'user.home')",
        "drop table published_locations",
        "from published_locations insert into other select *",
    ],
)
def test_public_query_is_refused(spark, data_dir, published, sql):
    with pytest.raises(reads.NotAllowed):
        reads.query_published(spark, sql.format(root=f"{data_dir}/sf0.001"), published)


def test_public_query_may_use_replace_and_subqueries(spark, published):
    sql = """
        with p as (select replace(project_id, '_', ' ') as name, row_id from published_locations)
        select name from p where row_id = (select min(row_id) from published_locations)"""
    (row,) = reads.query_published(spark, sql, published).collect()
    assert "_" not in row["name"]


def test_repeated_ledger_key_is_kept_once(spark):
    key = ("p", "a", datetime(2020, 1, 1), datetime(2020, 1, 2))
    other = ("p", "b", datetime(2020, 1, 1), datetime(2020, 1, 2))
    ledger = spark.createDataFrame([key, key, other], MOVEMENT_LEDGER)
    kept = tables.untrack_movements(ledger, spark.createDataFrame([other], MOVEMENT_LEDGER))
    assert [tuple(r) for r in kept.collect()] == [key]


def test_repeated_boundary_row_counts_once(spark):
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    square = ("p", [[ring]])
    once = fence.boundary_edges(spark.createDataFrame([square], BOUNDARIES))
    twice = fence.boundary_edges(spark.createDataFrame([square, square], BOUNDARIES))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_next_state_is_written(spark, data_dir):
    table = publish.next_location_ledger(spark, f"{data_dir}/sf0.001")
    assert all("location_ledger.parquet" in f for f in table.inputFiles())
    assert table.count() == table.select(F.countDistinct("fix_id")).first()[0] > 0


def test_segment_geometry_is_not_repeated_in_the_filter(spark, data_dir):
    plan = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    s = Snapshot(spark, f"{data_dir}/sf0.001")
    fenced = fence.with_segment_inside(s.movements, s.fence)
    assert plan(changes.movements_to_add(spark, f"{data_dir}/sf0.001")) < 2 * plan(fenced)
