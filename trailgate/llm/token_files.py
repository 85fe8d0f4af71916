"""Corpus as Huffman-coded token ids, in files ordered by document id.

``write`` tokenizes whole texts, counts every id over the corpus, derives one length-limited canonical
Huffman code from the counts, and writes the documents in ascending id order. ``read`` decodes the
files without the tokenizer or the texts.

Layout of a corpus folder: ``code`` has the code length of each id; ``blocks`` is a Parquet table whose
rows are independent blocks of whole documents (file, block, document ids and token counts, bit
offsets, payload). Files cover rising ranges of document ids, and blocks rise within a file.

Null and empty texts give the end id alone. Documents without an id come first; documents that share
an id follow each other in order of their tokens. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgate.llm.huffman import Code, code_lengths
from trailgate.llm.storage import materialise
from trailgate.llm.token_ids import WordTokenizer

MAX_BITS = 16
BLOCK_IDS = 1 << 20
FILE_BYTES = 64 << 20

BLOCK = "file int, block int, doc_ids array<long>, n_tokens array<long>, offsets array<long>, payload binary"
DOCUMENT = "file int, block int, place int, doc_id long, n_tokens long, ids binary"


def _tokenized(docs: DataFrame, tokenizer: WordTokenizer, end_id: int, id_column: str, text: str) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            yield pa.array([tokenizer.encode(x.as_py()) + end for x in batch], pa.binary())

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), encode(F.col(text).cast("binary")).alias("ids"))


def _id_counts(tokenized: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Occurrences of each id in the corpus; at most one row per id and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                own = np.bincount(np.frombuffer(value.as_buffer(), dtype), minlength=len(totals))
                own[: len(totals)] += totals
                totals = own
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen], pa.int64())], ["id", "n"])

    rows = tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write(
    docs: DataFrame, path: str, tokenizer: WordTokenizer, end_id: int, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Write the corpus folder ``path``, which must not exist yet."""
    spark, dtype = docs.sparkSession, tokenizer.dtype
    tokenized = materialise(_tokenized(docs, tokenizer, end_id, id_column, text), "token-ids")
    counts = _id_counts(tokenized, dtype)
    lengths = code_lengths(counts, max(MAX_BITS, len(counts).bit_length()))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file, block = Code(lengths), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            payload, offsets = code.encode(np.frombuffer(b"".join(texts), dtype))
            sizes = [len(t) // dtype.itemsize for t in texts]
            columns = [[file], [block], [doc_ids], [sizes], [offsets.tolist()], [payload]]
            kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = ["file", "block", "doc_ids", "n_tokens", "offsets", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                waiting += len(texts[-1]) // dtype.itemsize
                if waiting >= BLOCK_IDS:
                    yield flush()
                    doc_ids, texts, waiting, block = [], [], 0, block + 1
        if texts:
            yield flush()

    files = max(int(counts.sum()) * dtype.itemsize // FILE_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = tokenized.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(encode, BLOCK).write.parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Decode the corpus in ``path``: a row per document with its place and its ids (unsigned 32-bit,
    little-endian). Ascending (file, block, place) is ascending document order."""
    stored = spark.read.parquet(f"{path}/code").first()
    lengths = np.frombuffer(bytes(stored["lengths"]), np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                file, block, doc_ids, sizes, offsets, payload = (c[row].as_py() for c in batch.columns)
                ids = code.decode(payload, sum(sizes), np.array(offsets, np.int64)).astype("<u4").tobytes()
                ends = list(accumulate(sizes))
                texts = [ids[4 * (end - size) : 4 * end] for size, end in zip(sizes, ends)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file] * n, pa.int32()),
                        pa.array([block] * n, pa.int32()),
                        pa.array(range(n), pa.int32()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["file", "block", "place", "doc_id", "n_tokens", "ids"],
                )

    names = [field.split()[0] for field in BLOCK.split(", ")]
    return spark.read.parquet(f"{path}/blocks").select(*names).mapInArrow(decode, DOCUMENT)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids in the corpus before each block: (file, block, start).

    Only one total per file passes through the driver; blocks are summed within their file.
    """
    sized = spark.read.parquet(f"{path}/blocks").select(
        "file", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size")
    )
    totals = sorted(tuple(r) for r in sized.groupBy("file").agg(F.sum("size")).collect())
    before = accumulate([0, *(size for _, size in totals)])
    files = spark.createDataFrame([(file, start) for (file, _), start in zip(totals, before)], "file int, before long")
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(in_file), F.lit(0))
    return sized.join(files, "file").select("file", "block", (F.col("before") + earlier).alias("start"))

