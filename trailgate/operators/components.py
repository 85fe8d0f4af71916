"""Connected components of a graph given as links, without collecting links or components.

Alternates two steps until nothing changes: every node links its larger neighbours to the smallest
node it knows, then its smaller neighbours likewise. Both keep connectivity, and links shrink towards
stars around the smallest node of each component in a logarithmic number of rounds. Each step is an
aggregation with a map-side combine and a join, so a node with very many links is never one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.session import written


def _relink(neighbours: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours (and the node) to the smallest of them all."""
    least = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    moved = neighbours.join(least, "node")
    if keep_larger:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    else:
        own = least.select("node", F.col("root").alias("other"))
        moved = moved.select(F.col("other").alias("node"), F.col("root").alias("other")).union(own)
    return moved.where("node <> other").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes."""
    total = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of one ordered type, in any direction, repeats and self-links allowed;
    links with a null are ignored. Returns (node, root); nodes that are their own root are included.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = written(links.where("node <> other").distinct(), "components")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = written(_relink(_relink(both, keep_larger=True), keep_larger=False), "components")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    stars = links.select("node", F.col("other").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
