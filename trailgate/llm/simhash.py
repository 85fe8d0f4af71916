"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprint: every shingle of consecutive words is hashed to 64 bits; a bit of the fingerprint is set
when it is set in over half of the hashes.

Search: a fingerprint is mapped to the number of set bits in each of its short segments. The Manhattan
distance of two such count vectors never exceeds their bit distance, so pairs further apart than the
limit can be ruled out on the counts. Counts are kept in unary in the segment's own bits, which makes
that distance the number of differing bits of two embeddings. The count vector is cut into groups of
segments; within the limit at least all but ``max_bits`` groups agree, so pairs are found by equality
on every choice of that many groups (the cells of a grid), bounded by the Manhattan distance and then
verified on the fingerprints.

Copies share a fingerprint and are searched once. A fingerprint has a fixed number of others within
the limit (43,744 for three bits), so links grow with the number of distinct fingerprints and never
with the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise
from trailgate.llm.text import tokens
from trailgate.operators.components import connected_components

SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text; zero when it has no words."""
    words = tokens(text)
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Column expression: the SimHash of each text, as a signed long."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(x.as_py(), shingle) for x in batch], pa.int64())

    return of(text.cast("binary"))


def segment_counts(bits: Column, width: int) -> Column:
    """Number of set bits in each ``width``-bit segment, in unary in the segment's place."""
    mask = (1 << width) - 1
    out = F.lit(0).cast("long")
    for at in range(0, 64, width):
        count = F.bit_count(F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(mask)))
        unary = F.element_at(F.array(*(F.lit((1 << n) - 1).cast("long") for n in range(width + 1))), count + 1)
        out = out.bitwiseOR(F.shiftleft(unary, at))
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def grid_masks(groups: int, max_bits: int, width: int) -> list[int]:
    """Bit masks of every choice of all but ``max_bits`` of ``groups`` groups of segments."""
    segments = 64 // width
    own = [0] * groups
    for k in range(segments):
        own[k * groups // segments] |= ((1 << width) - 1) << (k * width)
    return [_signed(sum(chosen)) for chosen in combinations(own, groups - max_bits)]


def groups_for(fingerprint_count: int, max_bits: int) -> int:
    """Fewest groups for which a random fingerprint meets about one other in all its cells.

    More groups give narrower cells but more of them. The choice changes cost, never results.
    """
    bits = 45.3  # of equality information in 32 two-bit segment counts
    for groups in range(max_bits + 1, 13):
        kept = bits * (groups - max_bits) / groups
        if fingerprint_count * comb(groups, max_bits) <= 2**kept:
            return groups
    return 12


def links(distinct: DataFrame, max_bits: int, width: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in column ``bits`` within ``max_bits`` bits."""
    masks = grid_masks(groups_for(distinct.count(), max_bits), max_bits, width)
    cells = distinct.select("bits", segment_counts(F.col("bits"), width).alias("counts")).select(
        "bits", "counts", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in masks))).alias("k", "cell")
    )
    left = cells.select("k", "cell", F.col("bits").alias("a"), F.col("counts").alias("counts_a"))
    right = cells.select("k", "cell", F.col("bits").alias("b"), F.col("counts").alias("counts_b"))
    manhattan = F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b")))
    # Each fingerprint has many cells, which Spark's size estimate leaves out; without the hint it would broadcast them all.
    return (
        left.join(right.hint("merge"), ["k", "cell"])
        .where((F.col("a") < F.col("b")) & (manhattan <= max_bits))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
        .distinct()
    )


def fingerprint_groups(signed: DataFrame, max_bits: int) -> DataFrame:
    """The group of each different fingerprint of the written table ``signed`` (doc_id, bits): (bits, root, component_id).

    Groups are linked within ``max_bits`` bits, directly or through others; root is a fingerprint of the group.
    """
    distinct = materialise(signed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(links(distinct.select("bits"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(named, "root").select("bits", "root", "component_id")


def near_duplicates(
    docs: DataFrame, shingle: int, max_bits: int, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable. Null
    and empty texts have fingerprint zero and are linked like any other. A row without an id belongs
    to its group but never names it; a group without any id has a null component_id. Repeated rows
    are returned as often as they occur. Other columns are ignored.
    """
    signed = materialise(
        docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text), shingle).alias("bits")), "simhash"
    )
    names = fingerprint_groups(signed, max_bits).drop("root")
    return signed.join(names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
