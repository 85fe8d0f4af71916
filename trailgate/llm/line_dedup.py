"""Remove lines that repeat, exactly or up to a few words, across and within documents.

Of each group of like lines the first occurrence stays, by document id and place; the others are cut out of
their documents. Lines of fewer than ``LEAST_EXACT`` characters are left alone, as short lines repeat by chance.
Lines are near-equal when few words have to be replaced, added or left out to turn one into the other: one for every
``WORDS_AN_EDIT`` words of the longer line, at least one and at most ``MAX_EDITS``. Lines of fewer than ``LEAST_NEAR`` words
only go when they are equal.

Near-equal lines are found by a segment-partition join. A line is cut into one segment more than the
edits allowed, so at least one segment survives unchanged in any line within that distance. Segments have the same size in all lines
of a range of lengths; the first half of them is counted from the start of a line and the rest from its end. Of the segments
that survive, one has moved no further than there are segments between it and its end of the line.
So each line is indexed by its segments, and looks up only as many words to either side of each. Candidates are verified with
a bit-parallel automaton that keeps only the diagonals within the allowed distance.

Lines under one key are first compared with one of them, and then only with those to which no chain of near-equal lines
leads yet, so a large group of variants of one text is not compared pair by pair.

Equal lines are one entry of the index, however often they occur. Lines and words are known by 64-bit hashes of their
text; texts themselves are read again only for candidates. Documents keep all their columns. A null text stays null.
Documents with equal id and text get the same answer, and count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.llm.expressions import once, words_of
from trailgate.llm.storage import SMALL_ROWS, broadcast_if_small, materialise
from trailgate.operators.components import connected_components

LEAST_EXACT = 10
LEAST_NEAR = 10
WORDS_AN_EDIT = 20
#: As many as the automaton has diagonals for.
MAX_EDITS = 30


def edits_allowed(words: int) -> int:
    """Edits up to which a line is near-equal to one of so many words that is no shorter."""
    return min(max(words // WORDS_AN_EDIT, 1), MAX_EDITS)


#: Shortest longer line of each range of lengths; all of a range allow the same number of edits.
RANGES = (LEAST_NEAR, 14, 20, 28, *range(2 * WORDS_AN_EDIT, (MAX_EDITS + 1) * WORDS_AN_EDIT, WORDS_AN_EDIT))


def word_codes(line: Column) -> Column:
    return F.transform(words_of(line), lambda word: F.xxhash64(word))


def _ranges_of(words: Column) -> Column:
    """The ranges that a line belongs to: its own, and the next if a line there can be near-equal to it."""
    every = []
    for least, end in zip(RANGES, (*RANGES[1:], 2**31 - 1)):
        edits = edits_allowed(least)
        size = (least - edits) // (edits + 1)
        every.append(F.struct(*(F.lit(v).alias(n) for v, n in ((least - edits, "least"), (end, "end"), (edits, "edits"), (size, "size")))))
    return F.filter(F.array(*every), lambda r: (r["least"] <= words) & (words < r["end"]))


def segment_keys(codes: Column) -> Column:
    """Keys of a line given by its words' codes: structs of key, edits of the range, and whether it is an index entry.

    Index entries are the line's segments in their own places; the others are where a partner's may have moved.
    """

    def of_segment(r: Column, at: Column) -> Column:
        from_end = r["edits"] - at
        left = at <= from_end
        moved = F.least(at, from_end)
        start = F.when(left, at * r["size"]).otherwise(F.size(codes) - (from_end + 1) * r["size"])
        shifts = F.filter(
            F.sequence(-moved, moved), lambda by: (start + by >= 0) & (start + by + r["size"] <= F.size(codes))
        )

        def key(by: Column) -> Column:
            words = F.slice(codes, start + by + 1, r["size"])
            return F.struct(F.xxhash64(r["least"], at, words).alias("key"), r["edits"].alias("edits"), (by == 0).alias("indexed"))

        return F.transform(shifts, key)

    def of_range(r: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), r["edits"]), lambda at: of_segment(r, at)))

    return F.flatten(F.transform(_ranges_of(F.size(codes)), of_range))


def within_edits(a: Column, b: Column, edits: Column) -> Column:
    """Whether two arrays are within ``edits`` (30 at most) replaced, added or left out elements.

    For each number of edits, bit d of an integer says that the elements of ``a`` read so far and as many of ``b``, plus
    ``edits`` - d, are within that number.
    """
    band = 2 * edits + 1
    # The functions of this name take plain numbers only.
    up, down = (lambda bits, by, name=name: F.call_function(name, bits, by) for name in ("shiftleft", "shiftright"))
    ones = lambda count: up(F.lit(1).cast("long"), count) - 1
    whole = ones(band)
    none = F.lit(None).cast("long")

    def equal(padded: Column) -> Column:
        """For each element of ``a``, the diagonals on which ``b`` has the same; the lowest is the highest bit."""

        def compare(code: Column, at: Column) -> Column:
            near = F.slice(padded, at + 1, band)
            return F.aggregate(near, F.lit(0).cast("long"), lambda bits, other: bits * 2 + F.coalesce((other == code).cast("long"), F.lit(0)))

        return F.transform(a, compare)

    def step(state: Column, same: Column) -> Column:
        def row(rows: Column, e: Column) -> Column:
            before = F.get(state, e - 1)
            # A replaced element stays on its diagonal; one only in a moves to the next lower, only in b to the next higher.
            changed = before.bitwiseOR(F.shiftleft(before, 1)).bitwiseOR(F.shiftright(F.element_at(rows, -1), 1))
            return F.concat(rows, F.array(F.get(state, e).bitwiseAND(same).bitwiseOR(changed).bitwiseAND(whole)))

        return F.aggregate(F.sequence(F.lit(1), edits), F.array(F.get(state, F.lit(0)).bitwiseAND(same)), row)

    opened = F.transform(F.sequence(F.lit(0), edits), lambda e: up(ones(e + 1), edits - e))
    padded = F.concat(F.array_repeat(none, edits), b, F.array_repeat(none, band))
    diagonal = F.size(a) - F.size(b) + edits
    reached = F.aggregate(once(padded, equal), opened, step, lambda state: F.element_at(state, -1))
    return F.when(F.abs(diagonal - edits) > edits, False).otherwise(down(reached, diagonal).bitwiseAND(F.lit(1)) == 1)


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.posexplode(F.split("text", "\n")).alias("place", "line"))


def _verified(pairs: DataFrame, lines: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """Those ``pairs`` (a, b) of ids of ``lines`` (id, line) whose words' codes are ``near``."""
    wanted = materialise(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "line-ids")
    texts = materialise(lines.join(broadcast_if_small(wanted), "id").distinct().select("id", word_codes(F.col("line")).alias("line")), "line-texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"
    )
    # The pairs are few bytes but much work, so they are spread over all tasks.
    both = both.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return both.where(near(F.col("line_a"), F.col("line_b"))).select("a", "b")


def _past_common_start(both: Column) -> Column:
    """Both arrays ``a`` and ``b`` without the start they share, and reversed."""
    same = F.zip_with(both["a"], both["b"], lambda x, y: F.coalesce(x == y, F.lit(False)))

    def cut(at: Column) -> Column:
        first = F.when(at == 0, F.size(both["a"]) + 1).otherwise(at).cast("int")
        return F.struct(*(F.reverse(F.slice(both[x], first, F.size(both[x]))).alias(x) for x in "ab"))

    return once(F.array_position(same, False), cut)


def _near_equal(a: Column, b: Column) -> Column:
    """Whether two lines, given by their words' codes, are within the edits that the longer one allows."""
    longer = F.greatest(F.size(a), F.size(b))
    edits = F.least(F.greatest(F.floor(longer / WORDS_AN_EDIT), F.lit(1)), F.lit(MAX_EDITS)).cast("int")
    # An edit removes one word at most. This rules out nearly all lines that share no more than a phrase.
    lacking = (F.size(F.array_except(a, b)) <= edits) & (F.size(F.array_except(b, a)) <= edits)
    # What both share at their ends leaves the distance as it is.
    ends_off = once(F.struct(a.alias("a"), b.alias("b")), lambda both: once(_past_common_start(both), _past_common_start))
    near = once(F.struct(ends_off.alias("rest"), edits.alias("edits")), lambda x: within_edits(x["rest"]["a"], x["rest"]["b"], x["edits"]))
    return lacking & near


def _members(lines: DataFrame) -> DataFrame:
    """The lines (id, words, indexed) under each key that different lines share, one of them as its index entry."""
    keyed = lines.select("id", once(word_codes(F.col("line")), lambda codes: F.struct(F.size(codes).alias("words"), segment_keys(codes).alias("keys"))).alias("of"))
    every = keyed.select("id", "of.words", F.explode("of.keys").alias("found")).select("id", "words", "found.*")
    # Most keys belong to one line; they end here, in an aggregation of a few bytes a key.
    ids = every.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.max("indexed").alias("indexed"))
    shared = materialise(ids.where("indexed AND least <> most").select("key"), "line-keys")
    found = every.join(broadcast_if_small(shared), "key").groupBy("key", "id", "words", "edits").agg(F.max("indexed").alias("indexed"))
    return materialise(found, "line-members")


def near_equal_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) that join the ids of all near-equal ``lines`` (id, line), directly or through others."""
    members = _members(lines)
    one = F.struct("id", "words", "indexed")

    def pairs(met: DataFrame) -> DataFrame:
        close = F.abs(F.col("one.words") - F.col("two.words")) <= F.col("edits")
        met = met.where(close & (F.col("one.id") != F.col("two.id")) & (F.col("one.indexed") | F.col("two.indexed")))
        a, b = F.col("one.id"), F.col("two.id")
        return materialise(met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "line-pairs")

    first = members.groupBy("key").agg(F.min(one).alias("two"))
    links = materialise(_verified(pairs(members.select("key", "edits", one.alias("one")).join(first, "key")), lines, _near_equal), "line-links")

    roots = materialise(connected_components(links), "line-groups").withColumnRenamed("node", "id")
    grouped = members.join(broadcast_if_small(roots), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = grouped.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    grouped = materialise(grouped.join(mixed.select("key"), "key", "left_semi"), "line-strangers")
    # Lengths of near-equal lines are in one step of as many words as edits, or in neighbouring ones.
    grouped = grouped.withColumn("step", F.floor(F.col("words") / (F.col("edits") + 1)))
    longer = grouped.select("key", "step", "edits", "root", one.alias("one"))
    shorter = grouped.select("key", F.explode(F.array("step", F.col("step") + 1)).alias("step"), F.col("root").alias("other"), one.alias("two"))
    met = longer.join(shorter, ["key", "step"]).where("root <> other")
    return links.union(_verified(pairs(met), lines, _near_equal))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines to cut: (doc_id, version, places); version is the hash of the text."""
    lines = _lines(docs).select("line", F.xxhash64("line").alias("id"))
    roots = materialise(connected_components(near_equal_lines(lines)), "line-classes")
    occurrences = (
        _lines(docs, "doc_id", F.xxhash64("text").alias("version"))
        .where(F.length(F.trim("line")) >= LEAST_EXACT)
        .select("doc_id", "version", "place", F.xxhash64("line").alias("node"), F.md5("line").alias("exact"))
        .join(broadcast_if_small(roots), "node", "left")
        # Lines without a near-equal one are told apart by the longer hash.
        .select("doc_id", "version", "place", F.coalesce(F.col("root").cast("string"), "exact").alias("like"))
    )
    occurrences = materialise(occurrences, "line-places")
    place = F.struct("doc_id", "version", "place")
    first = occurrences.groupBy("like").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = occurrences.join(first, "like").where(place != F.col("first"))
    return later.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, the text without repeated lines, and ``lines_removed``.

    An input column of that name is replaced.
    """
    docs = docs.drop("lines_removed")
    cuts = materialise(repeated_lines(docs), "line-cuts").select(
        F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version"), F.col("places").alias("_cut_places")
    )
    size = cuts.agg(F.sum(F.size("_cut_places") + 4)).first()[0] or 0
    cuts = F.broadcast(cuts) if size <= 4 * SMALL_ROWS else cuts
    same = (F.xxhash64(docs["text"]) == F.col("_cut_version")) & docs["doc_id"].eqNullSafe(F.col("_cut_id"))
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("_cut_places", place))
    text = F.when(F.col("_cut_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size("_cut_places"), F.lit(0))
    joined = docs.join(cuts, same, "left")
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.when(F.col("_cut_places").isNull(), 0).otherwise(removed).alias("lines_removed"))
