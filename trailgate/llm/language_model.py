"""Log-probabilities of texts under a smoothed n-gram model, as a weighted backoff automaton.

States are the contexts seen in training, arcs the n-grams that continue them, and each state has a
failure arc to its longest shorter context, whose weight is the probability left for words that never
followed it. Scoring a text is one traversal from left to right that carries the state and adds up
log-probabilities.

Smoothing: P(w | h) = (count(h w) + PRIOR * P(w | h')) / (count(h) + PRIOR), h' being h without its first
word. Single words are discounted absolutely, and what that frees is the probability of the one event
"a word not seen in training", so all probabilities of a state sum to one. Texts start in the context
of an end token.

The model is never held in one place. Documents are packed into blocks of a bounded number of tokens.
Each block asks for the corpus counts of its own n-grams: requests meet in buckets of the 64-bit n-gram
hash, where they are summed over all blocks and answered. A block then builds the part of the automaton
that its texts can reach and scores them with it, so memory depends on the block size alone. N-grams
with equal 64-bit hashes are taken for one; with ten billion different ones a handful would be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise
from trailgate.llm.text import tokens

BLOCK_TOKENS = 1 << 19
BUCKET_TOKENS = 1 << 20
PRIOR = 200.0
END = b""

BLOCK = "block long, doc_ids array<long>, learn array<boolean>, sizes array<int>, words binary, hashes binary"
REQUEST = "size int, bucket int, block long, keys binary, counts binary"
ANSWER = "size int, bucket int, block long, counts binary, tokens long, kinds long, once long, twice long"
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, base_logs double, score double"


def _record(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in list(kinds.items())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block in order of appearance; every text is END, its words, END."""
    block = TaskContext.get().partitionId() << 32

    def close() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in numbers], np.uint64)
        words = np.concatenate(texts).astype(np.int32)
        return _record(BLOCK, [[block], [doc_ids], [learn], [list(map(len, texts))], [words.tobytes()], [hashes.tobytes()]])

    numbers, doc_ids, learn, texts, waiting = {END: 0}, [], [], [], 0
    for batch in batches:
        for doc_id, learned, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = [numbers.setdefault(w, len(numbers)) for w in tokens(text.as_py())]
            doc_ids.append(doc_id)
            learn.append(learned)
            texts.append(np.array([0, *words, 0], np.int64))
            waiting += len(words) + 1
            if waiting >= BLOCK_TOKENS:
                yield close()
                numbers, doc_ids, learn, texts, waiting = {END: 0}, [], [], [], 0
                block += 1
    if texts:
        yield close()


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers byte by byte place, as the high bytes of small ones are all zero."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _expand(squeezed: bytes) -> np.ndarray:
    planes = pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class _Grams:
    """The distinct n-grams of a block, by number of words."""

    def __init__(self, order: int, sizes: np.ndarray, words: np.ndarray, hashes: np.ndarray):
        self.words, self.starts = words, np.cumsum(sizes) - sizes
        place = np.arange(len(words)) - np.repeat(self.starts, sizes)
        #: For each size: sorted keys, where each first ends, the number of the n-gram ending at each
        #: word, and whether one ends there at all.
        self.keys, self.first, self.number, self.valid = {}, {}, {}, {}
        key = hashes[words]
        for size in range(1, order + 1):
            if size > 1:
                longer = (np.roll(key, 1) ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[words]
                key = (longer ^ (longer >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            valid = np.flatnonzero(place >= size - 1)
            self.keys[size], first, number = np.unique(key[valid], return_index=True, return_inverse=True)
            self.first[size] = valid[first]
            self.number[size] = np.zeros(len(words), np.int64)
            self.number[size][valid] = number
            self.valid[size] = valid
        self.place = place


def _unpack(order: int, sizes: list[int], words: bytes, hashes: bytes) -> tuple[np.ndarray, _Grams]:
    lengths = np.array(sizes, np.int64)
    return lengths, _Grams(order, lengths, np.frombuffer(words, np.int32).astype(np.int64), np.frombuffer(hashes, np.uint64))


def _requests(order: int, buckets: int):
    """Each block's distinct n-grams with their counts in its training texts, cut into hash buckets."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, learn, sizes, words, hashes = (c[row].as_py() for c in batch.columns)
                lengths, grams = _unpack(order, sizes, words, hashes)
                # The END that opens a text is context only and not an event.
                counted = np.repeat(np.array(learn, bool), lengths) & (grams.place > 0)
                rows = []
                for size, keys in grams.keys.items():
                    valid = grams.valid[size]
                    counts = np.bincount(grams.number[size][valid], counted[valid], len(keys)).astype(np.int32)
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    rows += [
                        # Keys are sorted, so their differences are smaller numbers.
                        (size, bucket, block, _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b]))
                        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:]))
                        if a < b
                    ]
                yield _record(REQUEST, list(zip(*rows)))

    return ask


def _answer(bucket: pa.Table) -> pa.Table:
    """Sum the counts of each n-gram over all blocks and answer every block in the order it asked."""
    asked = [np.cumsum(_expand(k.as_py()), dtype=np.uint64) for k in bucket["keys"]]
    counts = np.concatenate([_expand(c.as_py()) for c in bucket["counts"]]).astype(np.int64)
    _, number = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(number, counts).astype(np.int64)
    answers = np.split(totals[number], np.cumsum([len(k) for k in asked])[:-1])
    n = len(asked)
    summary = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum()), int((totals == 2).sum())]
    columns = [bucket["size"].to_pylist(), bucket["bucket"].to_pylist(), bucket["block"].to_pylist()]
    columns += [[_squeeze(a) for a in answers], *([value] + [0] * (n - 1) for value in summary)]
    return pa.Table.from_batches([_record(ANSWER, columns)])


class BackoffAutomaton:
    """The states and arcs that the texts of one block can reach."""

    def __init__(self, grams: _Grams, counts: dict[int, np.ndarray], tokens: int, kinds: int, discount: float):
        order, words = max(counts), grams.words
        seen = np.maximum(counts[1] - discount, 0) / max(tokens, 1)
        unseen = discount * kinds / tokens if tokens else 1.0
        probability = np.where(counts[1] > 0, seen, unseen)
        self.width = int(words.max(initial=0)) + 1
        state = {0: np.zeros(len(words), np.int64)}  # by number of words: the context ending at each word
        self.failure, self.failure_weight = [np.zeros(1, np.int64)], [np.zeros(1)]
        self.arcs: dict[int, int] = {}
        weights, targets, states = [], [], 1
        for size in range(1, order + 1):
            first, count, number = grams.first[size], counts[size], grams.number[size]
            if size > 1:
                context = counts[size - 1][grams.number[size - 1][first - 1]]
                probability = (count + PRIOR * probability[grams.number[size - 1][first]]) / (context + PRIOR)
            shorter = state[size - 1][first]
            if size < order:
                own = np.where(count > 0, states + np.cumsum(count > 0) - 1, shorter)
                self.failure.append(shorter[count > 0])
                self.failure_weight.append(np.log10(PRIOR / (count[count > 0] + PRIOR)))
                states += int((count > 0).sum())
                state[size] = np.where(grams.place >= size - 1, own[number], state[size - 1])
            target = state[min(size, order - 1)][first]
            source = state[size - 1][first - 1] if size > 1 else np.zeros(len(first), np.int64)
            kept = np.flatnonzero(count > 0) if size > 1 else np.arange(len(first))
            at = sum(map(len, weights))
            self.arcs.update(zip((source[kept] * self.width + words[first[kept]]).tolist(), range(at, at + len(kept))))
            weights.append(np.log10(probability[kept]))
            targets.append(target[kept])
        self.weight, self.target = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.failure = np.concatenate(self.failure).tolist()
        self.failure_weight = np.concatenate(self.failure_weight).tolist()

    def score(self, text: list[int]) -> float:
        """Log10 probability of the words after the opening END; the state is carried along."""
        arcs, width, weight, target = self.arcs, self.width, self.weight, self.target
        state, total = target[arcs[text[0]]], 0.0
        for word in text[1:]:
            while (arc := arcs.get(state * width + word)) is None:
                total += self.failure_weight[state]
                state = self.failure[state]
            total += weight[arc]
            state = target[arc]
        return total


def _scores(order: int, training_tokens: int, kinds: int, discount: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, learn, sizes, words, hashes, answers = (c[row].as_py() for c in batch.columns)
                lengths, grams = _unpack(order, sizes, words, hashes)
                answers.sort(key=lambda a: (a["size"], a["bucket"]))
                counts = {
                    size: np.concatenate([_expand(a["counts"]) for a in answers if a["size"] == size] or [[]]).astype(np.int64)
                    for size in range(1, order + 1)
                }
                automaton = BackoffAutomaton(grams, counts, training_tokens, kinds, discount)
                count = np.where(grams.place > 0, counts[1][grams.number[1]], -1)
                known = np.add.reduceat((count > 0).astype(np.int64), grams.starts)
                logs = np.add.reduceat(np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.1), 0.0), grams.starts)
                texts = np.split(grams.words, grams.starts[1:])
                scores = [automaton.score(t.tolist()) for t in texts]
                yield _record(SCORED, [doc_ids, learn, (lengths - 1).tolist(), known, logs, scores])

    return score


def score_texts(docs: DataFrame, learn: str, order: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn a model of ``order`` words from the rows where ``learn`` holds and score every row.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased, and one end token. Null
    texts count as empty, and a null in ``learn`` as false. Returns doc_id, learned, n_tokens, n_known (tokens
    seen in training), train_tokens, train_kinds (different ones), base_score and score, both log10.
    The base score is that of single words with 0.1 added to each count, unseen words being one more
    word. Repeated rows are counted and returned as often as they occur. Other columns are ignored.
    """
    chosen = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
        F.col(text).cast("binary").alias("text"),
    )
    blocks = materialise(chosen.mapInArrow(_pack, BLOCK), "model-blocks")
    size = blocks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = size // 4 // BUCKET_TOKENS + 1
    asked = blocks.select("block", "learn", "sizes", "words", "hashes").mapInArrow(_requests(order, buckets), REQUEST)
    answered = materialise(asked.groupBy("size", "bucket").applyInArrow(_answer, ANSWER), "model-counts")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds", "once", "twice")]
    n_tokens, kinds, once, twice = answered.where("size = 1").agg(*sums).first()
    # With no word seen once or twice, half a count is set aside for unseen words.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    answers = answered.groupBy("block").agg(F.collect_list(F.struct("size", "bucket", "counts")).alias("answers"))
    scored = blocks.join(answers, "block").select("doc_ids", "learn", "sizes", "words", "hashes", "answers")
    base = F.col("base_logs") - F.col("n_tokens") * F.log10(F.lit(n_tokens + 0.1 * (kinds + 1)))
    return scored.mapInArrow(_scores(order, n_tokens, kinds, discount), SCORED).select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        F.lit(kinds).cast("long").alias("train_kinds"),
        base.alias("base_score"),
        "score",
    )
