"""Find benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words (an item with fewer words is one
window). A document contains a window only if it contains all its words, so it is enough to join on
one necessary word: the window's rarest, by its count over all documents. Where that word occurs, its
place in the window fixes where the window would start; starts that would leave the document are
ruled out by length and position, and the rest are verified word by word.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have no words and match nothing. Items with equal text are all reported; an item without
an id still marks words and is listed under the empty string. Other columns are ignored.

The windows of a block of benchmark items of bounded size are sent to every task. A larger benchmark
is searched block by block, and the blocks' findings are merged per document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.llm.text import alphanumeric_words

BLOCK_BYTES = 16 << 20

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)
FOUND_DDL = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def windows(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``size`` words; all words when there are fewer; nothing when there are none."""
    for at in range(max(1, len(words) - size + 1) if words else 0):
        yield tuple(words[at : at + size])


class WindowIndex:
    """Windows of benchmark items by their rarest word."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], size: int, counts: dict[bytes, int]):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, words in items:
            for window in windows(words, size):
                owners[window].add(item)
        self.by_word: dict[bytes, list[tuple[int, tuple[bytes, ...], tuple[str, ...]]]] = defaultdict(list)
        for window, names in owners.items():
            rarest = min(window, key=lambda w: (counts.get(w, 0), w))
            if counts.get(rarest, 0):
                self.by_word[rarest].append((window.index(rarest), window, tuple(names)))

    def search(self, words: list[bytes]) -> tuple[list[dict], list[str]]:
        """Merged spans of words that lie in an occurrence of a window, and the items these are from."""
        by_word, starts, found = self.by_word, {}, set()
        for at in [i for i, word in enumerate(words) if word in by_word]:
            for offset, window, names in by_word[words[at]]:
                start = at - offset
                if 0 <= start <= len(words) - len(window) and tuple(words[start : start + len(window)]) == window:
                    starts[start] = max(starts.get(start, 0), start + len(window))
                    found.update(names)
        spans: list[dict] = []
        for start, stop in sorted(starts.items()):
            if spans and start <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(spans[-1]["stop"], stop)
            else:
                spans.append({"start": start, "stop": stop})
        return spans, sorted(found)


def _word_counts(docs: DataFrame, text: str, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents; at most one row per wanted word comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                totals.update(filter(wanted.__contains__, alphanumeric_words(value.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["word", "n"]
        )

    parts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _search(text: Column, index: WindowIndex) -> Column:
    @F.arrow_udf(FOUND_DDL)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                words = alphanumeric_words(value.as_py())
                spans, items = index.search(words)
                rows.append({"n_words": len(words), "spans": spans, "items": items})
            yield pa.array(rows, FOUND)

    return search(text.cast("binary"))


def _indexes(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, size: int, block_bytes: int):
    """One index for each block of at most about ``block_bytes`` of benchmark text."""
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")
    ).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        split = [(r["item"], alphanumeric_words(r["text"].encode())) for r in own]
        counts = _word_counts(docs, text, frozenset(w for _, words in split for w in words))
        yield WindowIndex(split, size, counts)


def _merged(spans: Column) -> Column:
    """Union of spans that may overlap or touch."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        touches = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["stop"])
        return F.when(touches, joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: bigint, stop: bigint>>"), add)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: doc_id, n_words, spans (start, stop) of words hit, and items whose windows occur."""
    passes = [
        docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("version"), _search(F.col(text), index).alias("found"))
        for index in _indexes(docs, text, benchmark, item_id, item_text, window, block_bytes)
    ]
    if len(passes) == 1:
        return passes[0].select("doc_id", "found.*")
    every = reduce(DataFrame.union, passes).select("doc_id", "version", "found.*")
    merged = every.groupBy("doc_id", "version", "n_words").agg(
        _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(passes)).cast("int").alias("copies"),
    )
    # Each block reports every row once, so repeated rows are restored from the number of reports.
    return merged.select("doc_id", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def hit_words(spans: Column) -> Column:
    """Number of words in merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns in which no window of the benchmark occurs."""
    kept = docs
    for index in _indexes(docs, text, benchmark, "item_id", "text", window, BLOCK_BYTES):
        kept = kept.where(F.size(_search(F.col(text), index)["spans"]) == 0)
    return kept
