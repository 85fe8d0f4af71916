"""Jobs that compute the change sets of one run from the tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgate.operators import changes
from trailgate.plans.snapshot import Snapshot


def locations_to_add(spark: SparkSession, root: str) -> DataFrame:
    """Fixes that should be published now."""
    return Snapshot(spark, root).locations_to_add()


def locations_to_remove(spark: SparkSession, root: str) -> DataFrame:
    """Published fix ids to withdraw."""
    return Snapshot(spark, root).locations_to_remove()


def movements_to_add(spark: SparkSession, root: str) -> DataFrame:
    """Movements that should be published now."""
    return Snapshot(spark, root).movements_to_add()


def movements_to_remove(spark: SparkSession, root: str) -> DataFrame:
    """Published movement keys to withdraw."""
    return Snapshot(spark, root).movements_to_remove()


def unpublished_locations(spark: SparkSession, root: str) -> DataFrame:
    """Visible, untracked fixes of opted-in projects, before the boundary test."""
    s = Snapshot(spark, root)
    return changes.unpublished_locations(s.locations, s.location_ledger, s.projects)
