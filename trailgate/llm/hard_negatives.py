"""Hard negatives of anchor vectors by inner product: near to the anchor, but of another label.

Vectors are searched in buckets of similar length. Each bucket keeps its vectors scaled to length one, with
the values of every coordinate sorted. For an inner product of at least t with a vector no longer than the bucket's
longest, an anchor allows each coordinate only a range of values around its own, narrowest where the anchor's own
coordinate is large. The vectors within the ranges of the anchor's few largest coordinates are the candidates,
and the products of these are computed exactly. t is the least score that can still enter an anchor's results: it
rises as results are found, and buckets too short to reach it are skipped.

Spark deals the work in cells of one run of lengths and one part of the anchors, so that every anchor
meets every vector once, no task holds more than one cell, and only the best of each cell are merged.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise

#: Vectors of a bucket, and vectors and anchors of a cell (about).
BUCKET = 2048
CELL_VECTORS = 8192
CELL_ANCHORS = 2048
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 5
_SLACK = 1e-9
_NONE = np.iinfo(np.int64).min


class LengthBucket:
    """Vectors of similar length, found by the values of their coordinates."""

    def __init__(self, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        self.longest = float(length.max(initial=0.0))
        self.unit = vectors / np.where(length > 0, length, 1.0)[:, None]
        self.order = np.argsort(self.unit, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(self.unit.T, self.order, 1)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray | None:
        """Positions of all vectors whose product with ``query`` may be ``least`` or more; None means all."""
        if least <= 0:
            return None
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        reach = self.longest * length
        if reach * (1 + _SLACK) < least:
            return np.empty(0, np.int64)
        # Within this angle of the query, a coordinate's angle differs from the query's by no more.
        angle = np.arccos(min(1.0, least / reach))
        focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(query[focus] / length, -1, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - _SLACK
        high = np.cos(np.maximum(own - angle, 0.0)) + _SLACK
        first = [self.sorted[f].searchsorted(a) for f, a in zip(focus, low)]
        last = [self.sorted[f].searchsorted(b, "right") for f, b in zip(focus, high)]
        narrow = np.argsort(np.subtract(last, first), kind="stable")
        found = self.order[focus[narrow[0]], first[narrow[0]] : last[narrow[0]]]
        for k in narrow[1:]:
            value = self.unit[found, focus[k]]
            found = found[(value >= low[k]) & (value <= high[k])]
        return found


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` by score, then by smaller id."""
    if len(scores) > count:
        limit = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = scores >= limit
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def search(buckets: list[tuple], query: np.ndarray, allowed, windows: list[tuple[int, int]], count: int) -> list[tuple]:
    """For each window of scores (least, most), both included, the first ``count`` of the vectors that
    ``allowed`` (ids, labels to a mask) admits, as (ids, scores).

    ``buckets`` holds (index, ids, labels, vectors), longest vectors first.
    """
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    open_ = [low <= high for low, high in windows]
    for bucket, ids, labels, vectors in buckets:
        needed = [int(s[-1]) if len(s) == count else low for (_, s), (low, _), o in zip(best, windows, open_) if o]
        if not needed:
            break
        at = bucket.candidates(query, min(needed))
        if at is not None:
            if not len(at):
                continue
            ids, labels, vectors = ids[at], labels[at], vectors[at]
        fits = allowed(ids, labels)
        ids, scores = ids[fits], vectors[fits] @ query
        for k, (low, high) in enumerate(windows):
            within = (scores >= low) & (scores <= high)
            if open_[k] and within.any():
                held = best[k]
                best[k] = _best(np.concatenate((held[0], ids[within])), np.concatenate((held[1], scores[within])), count)
    return best


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors; vectors with fewer components than the longest are filled up with zeros."""
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors


def _search_cells(vectors: DataFrame, anchors: DataFrame, runs: int, queries_of, count: int, extra: str) -> DataFrame:
    """Every anchor against every vector; ``queries_of`` gives an anchor's filter, score windows and their names."""
    parts = max(1, -(-anchors.count() // CELL_ANCHORS))
    left = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    right = right.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    schema = f"anchor_id long, {extra} long, other_id long, score long"

    def cell(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            ids, labels, rows = _columns(found)
            anchor_ids, anchor_labels, queries = _columns(asked)
            width = max(rows.shape[1], queries.shape[1])
            rows, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, queries))
            order = np.lexsort((ids, -(rows**2).sum(1)))
            buckets = []
            for at in range(0, len(order), BUCKET):
                own = order[at : at + BUCKET]
                buckets.append((LengthBucket(rows[own]), ids[own], labels[own], rows[own]))
            for k, query in enumerate(queries):
                allowed, windows, names = queries_of(anchor_ids[k], anchor_labels[k], asked, k)
                for name, (others, scores) in zip(names, search(buckets, query, allowed, windows, count)):
                    out += [(int(anchor_ids[k]), name, int(i), int(s)) for i, s in zip(others, scores)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["anchor_id", extra, "other_id", "score"])

    cells = left.groupBy("run", "part").cogroup(right.groupBy("run", "part")).applyInArrow(cell, schema)
    first = Window.partitionBy("anchor_id", extra).orderBy(F.desc("score"), "other_id")
    return cells.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest vectors of the same label.

    ``vectors`` has vec_id (unique), label and vector (whole numbers). An anchor's positives are the first
    ``positives`` other vectors of its label, by inner product and then by smaller id. For each, the first
    ``negatives`` vectors of other labels are returned whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Anchors without a positive, and positives without such a vector, have no row. A null
    label takes no part. An empty table gives an empty result.
    """
    known = materialise(vectors.where("label IS NOT NULL").select("vec_id", F.col("label").cast("long").alias("label"), "vector"), "negative-vectors")
    runs = max(1, -(-known.count() // CELL_VECTORS))
    length = F.aggregate("vector", F.lit(0).cast("double"), lambda total, x: total + x.cast("double") * x)
    # Ids break ties of length, so vectors of one length are dealt to as many runs as they need.
    dealt = known.withColumn("length", length).repartitionByRange(runs, F.desc("length"), "vec_id")
    dealt = materialise(dealt.select("vec_id", "label", "vector", F.spark_partition_id().alias("run")), "negative-runs")
    runs = (dealt.agg(F.max("run")).first()[0] or 0) + 1
    anchors = known.where(is_anchor)

    def same_label(anchor: int, label: int, _: pa.Table, k: int) -> tuple:
        return lambda ids, labels: (labels == label) & (ids != anchor), [(_NONE, np.iinfo(np.int64).max)], [0]

    nearest = _search_cells(dealt, anchors, runs, same_label, positives, "none")
    nearest = materialise(nearest.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # At most ``positives`` for each anchor.
    own = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def windows(anchor: int, label: int, asked: pa.Table, k: int) -> tuple:
        found = asked["positives"][k].as_py()
        limits = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100) for p in found]
        return lambda ids, labels: labels != label, limits, [p["positive_id"] for p in found]

    mined = _search_cells(dealt, anchors.join(own, "vec_id"), runs, windows, negatives, "positive_id")
    return mined.join(nearest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
