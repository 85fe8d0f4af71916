"""Intermediate results as Parquet in the shared checkpoint folder.

A written table cuts the lineage, so a lost executor costs a re-read and not a re-run, and it gives
later joins exact sizes to plan with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.session import work_dir

#: Tables of short fixed-width rows are sent to every task up to this many rows.
SMALL_ROWS = 500_000


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a fresh folder below the checkpoint folder and return it as a scan."""
    spark = frame.sparkSession
    path = work_dir(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Mark a written table of short rows for broadcast if its row count allows it; else it is joined by
    shuffle."""
    return F.broadcast(frame) if frame.count() <= SMALL_ROWS else frame
