"""Pack documents into training sequences of fixed length, keeping related documents apart.

Documents longer than a sequence are cut: full pieces fill a sequence each, the rest is packed. Items
are placed by best fit in order of falling length: sequences are kept in order of the room they have
left, and the search starts at the tightest that fits and moves on to the next until one is
compatible. Compatibility is read from two bitmaps of each sequence:

* clusters: no two documents of one duplicate cluster share a sequence;
* sources: each source has as many places in a sequence as an even spread of its documents needs, so a
  small source occurs once and one with a third of all documents is neither concentrated nor the reason
  for half-empty sequences.

Items are dealt at random into shards of a bounded number, and each is packed by itself. No source,
cluster or repeated row can fill a shard, and search within one is bounded. The price is a few part-filled
sequences for each shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise

SHARD_ITEMS = 4096
PLACED = "sequence long, start long, doc_id long, piece int, n_tokens long"


def best_fit(items: Iterable[tuple[int, object, object]], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and start of each (length, source, cluster), in the order given."""
    items = list(items)
    needed = max(1, -(-sum(length for length, _, _ in items) // capacity))
    source_bits, cluster_bits, width = {}, {}, 0
    for source, count in Counter(source for _, source, _ in items).items():
        places = -(-count // needed)
        source_bits[source] = ((1 << places) - 1) << width
        width += places
    placed: list[tuple[int, int]] = [(0, 0)] * len(items)
    room: list[tuple[int, int]] = []  # (tokens left, sequence), in order
    sources: list[int] = []
    clusters: list[int] = []
    for item in sorted(range(len(items)), key=lambda i: -items[i][0]):
        length, source, cluster = items[item]
        places = source_bits[source]
        copy = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        at = bisect_left(room, (length, -1))
        while at < len(room) and (clusters[room[at][1]] & copy or sources[room[at][1]] & places == places):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        free = places & ~sources[sequence]
        sources[sequence] |= free & -free
        clusters[sequence] |= copy
        placed[item] = sequence, capacity - left
        if left > length:
            insort(room, (left - length, sequence))
    return placed


def pack(docs: DataFrame, capacity: int) -> DataFrame:
    """Place every token of ``docs`` (doc_id, source, cluster, n_tokens) in a sequence of ``capacity``.

    Returns sequence, start (place in it), doc_id, piece (number of the part of a longer document, from
    0) and n_tokens. Null sources are one source; documents with a null cluster are duplicates of nothing. Documents
    without tokens take no place and are not returned. Repeated rows are packed as often as they occur.
    """
    rows = docs.select("doc_id", "source", "cluster", F.col("n_tokens").cast("long"), F.monotonically_increasing_id().alias("row"))
    rows = materialise(rows.where("n_tokens > 0"), "packing-items")
    last = F.floor((F.col("n_tokens") - 1) / capacity).cast("int")
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    shards = pieces.count() // SHARD_ITEMS + 1
    items = pieces.select(
        F.pmod(F.xxhash64("row", "piece"), F.lit(shards)).alias("shard"),
        "doc_id",
        "piece",
        "source",
        F.coalesce(F.col("cluster").cast("string"), F.concat(F.lit("row "), "row")).alias("cluster"),
        F.least(F.lit(capacity), F.col("n_tokens") - F.col("piece").cast("long") * capacity).alias("length"),
        "row",
    )

    def place(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("row", "ascending"), ("piece", "ascending")])
        length, source, cluster = (shard[c].to_pylist() for c in ("length", "source", "cluster"))
        placed = best_fit(zip(length, source, cluster), capacity)
        first = shard["shard"][0].as_py() * (SHARD_ITEMS << 8)
        return pa.table(
            {
                "sequence": pa.array([first + s for s, _ in placed], pa.int64()),
                "start": pa.array([start for _, start in placed], pa.int64()),
                "doc_id": shard["doc_id"],
                "piece": shard["piece"],
                "n_tokens": shard["length"],
            }
        )

    return items.groupBy("shard").applyInArrow(place, PLACED)
