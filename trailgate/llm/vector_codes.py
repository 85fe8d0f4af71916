"""Compress vectors to one short code for each of their parts.

Each part position has a codebook, refined by rounds of k-means in whole numbers: every part goes to its
nearest entry, then each entry becomes the rounded-down mean of its parts. The nearest entry is found in a tree
over the entries. A node picks a few far-apart entries as split points, gives every other entry to the
nearest of them, and stores for each group the least and greatest distance of its entries from every
split point. The distance of a part from a split point then rules out whole groups: those that it cannot reach within
the best distance found so far. Groups are ruled out only strictly, with room for rounding, and entries are compared by
exact squared distances, so that ties go to the lower index.

Codebooks have a fixed size. Tasks send sums for each entry, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.llm.storage import broadcast_if_small, materialise

_ROOM = 1e-6
_CHUNK = 1 << 15


@dataclass
class EntryTree:
    """Split points of a node, and under each the rest of its entries with their distance ranges."""

    splits: np.ndarray
    groups: list[EntryTree | None]
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def over(cls, entries: np.ndarray, members: np.ndarray, fanout: int = 4) -> EntryTree | None:
        """A tree over the entries at the positions ``members``."""
        if not len(members):
            return None
        apart = lambda a: np.sqrt(((entries[members] - entries[a]) ** 2).sum(1).astype(np.float64))
        splits, distances = [int(members[0])], [apart(members[0])]
        while len(splits) < min(fanout, len(members)):
            # The entry farthest from all split points so far; copies of split points come last.
            far = np.where(np.isin(members, splits), -1.0, np.min(distances, axis=0))
            splits.append(int(members[far.argmax()]))
            distances.append(apart(splits[-1]))
        distances = np.array(distances)
        rest = ~np.isin(members, splits)
        owner = distances.argmin(0)
        groups, shape = [], (len(splits), len(splits))
        least, greatest = np.full(shape, np.inf), np.full(shape, -np.inf)
        for j in range(len(splits)):
            own = rest & (owner == j)
            groups.append(cls.over(entries, members[own], fanout))
            if own.any():
                least[:, j], greatest[:, j] = distances[:, own].min(1), distances[:, own].max(1)
        return cls(np.array(splits), groups, least, greatest)

    def search(self, entries: np.ndarray, parts: np.ndarray, at: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        """Improve ``best`` (squared distance) and ``index`` (entry) of the parts at the positions ``at``."""
        away = np.empty((len(at), len(self.splits)))
        for k, split in enumerate(self.splits):
            squared = ((parts[at] - entries[split]) ** 2).sum(1)
            away[:, k] = np.sqrt(squared.astype(np.float64))
            nearer = (squared < best[at]) | ((squared == best[at]) & (split < index[at]))
            best[at[nearer]], index[at[nearer]] = squared[nearer], split
        for j, group in enumerate(self.groups):
            if group is not None:
                reach = np.sqrt(best[at].astype(np.float64))[:, None] * (1 + _ROOM) + _ROOM
                possible = ((away + reach >= self.least[:, j]) & (away - reach <= self.greatest[:, j])).all(1)
                if possible.any():
                    group.search(entries, parts, at[possible], best, index)


def nearest_entries(entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index."""
    tree = EntryTree.over(entries, np.arange(len(entries)))
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    for at in range(0, len(parts), _CHUNK):
        tree.search(entries, parts, np.arange(at, min(at + _CHUNK, len(parts))), best, index)
    return index, best


def _parts(batch: pa.RecordBatch, positions: int, width: int) -> np.ndarray:
    """Vectors as (position, row, component); missing components count as zero."""
    lists = batch["vector"]
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(sizes), positions * width), np.int64)
    whole[np.arange(positions * width) < sizes[:, None]] = lists.flatten().to_numpy()
    return whole.reshape(len(sizes), positions, width).transpose(1, 0, 2)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the rounded-down mean of the parts nearest to it, if it has any."""
    positions, size, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((positions, size), np.int64)
        for batch in batches:
            for position, parts in enumerate(_parts(batch, positions, width)):
                index, _ = nearest_entries(codebooks[position], parts)
                count[position] += np.bincount(index, minlength=size)
                np.add.at(total[position], index, parts)
        flat = np.dstack((count, total)).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "amount"])

    partial = vectors.select("vector").mapInArrow(sums, "place long, amount long")
    # As many rows as the codebooks have numbers.
    found = partial.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow().sort_by("place")
    found = found["amount"].to_numpy().reshape(positions, size, width + 1)
    count, total = found[:, :, :1], found[:, :, 1:]
    return np.where(count > 0, total // np.maximum(count, 1), codebooks)


def compress(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Code every row of ``vectors`` (vec_id, unique; label; vector of whole numbers).

    Vectors are cut into ``positions`` equal parts. Codebooks start as the parts of the ``entries`` (at most
    256) smallest ids. Returns vec_id, code (two hex digits for each part), error (squared distances from
    the entries, summed), label_error (of all vectors of the label; those without a label count together) and
    codebooks_sha256 (of all entries' numbers in order, joined by commas).

    Vectors shorter than others, or not divisible into equal parts, are filled up with zeros. With fewer
    vectors than entries, codebooks are as small as the table. An empty table gives an empty result.
    """
    vectors = materialise(vectors.select("vec_id", "label", "vector"), "code-vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // positions))
    first = vectors.orderBy("vec_id").limit(entries).select("vec_id", "vector").toArrow().sort_by("vec_id").combine_chunks()
    codebooks = _parts(first.to_batches()[0], positions, width) if first.num_rows else np.zeros((positions, 1, width), np.int64)
    for _ in range(rounds if first.num_rows else 0):
        codebooks = refine(vectors, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(codebooks[k], parts) for k, parts in enumerate(_parts(batch, positions, width))]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = materialise(vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "codes")
    totals = materialise(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "code-errors")
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
