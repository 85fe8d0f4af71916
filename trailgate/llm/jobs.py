"""The operators applied to whole tables of a root folder, with production settings."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgate.llm import (
    decontaminate,
    exact_dedup,
    hard_negatives,
    language_model,
    line_dedup,
    packing,
    perspectives,
    quality,
    simhash,
    text_outliers,
    token_files,
    url_filter,
    vector_codes,
)
from trailgate.llm.storage import materialise
from trailgate.llm.text import tokens
from trailgate.llm.token_ids import WordTokenizer
from trailgate.llm.url_filter import Rule
from trailgate.llm.vectors import whole_vectors
from trailgate.session import work_dir

SIMHASH_SHINGLE = 3
SIMHASH_MAX_BITS = 3
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BENCHMARK_WINDOW = 10
MODEL_ORDER = 3
LEAST_QUALITY = 0.7
NEGATIVE_SCALE = 256
CODE_SCALE = 4096
SEQUENCE_TOKENS = 2048
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, through a fresh digest index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index"), buckets)
    return exact_dedup.deduplicate(_table(spark, root, "documents"), index)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), SIMHASH_SHINGLE, SIMHASH_MAX_BITS)


def tokenized_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as Huffman-coded token ids and check it in: where each document starts, its
    length and the checksum of its ids, all from the files as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-files")
    token_files.write(_table(spark, root, "documents"), path, WordTokenizer.from_file(f"{folder}/{TOKENIZER}"), END_ID)

    @F.arrow_udf("long")
    def crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([zlib.crc32(x.as_buffer()) for x in batch], pa.int64())

    read = token_files.read(spark, path).select("file", "block", "place", "doc_id", "n_tokens", crc32("ids").alias("ids_crc32"))
    in_block = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n_tokens").over(in_block), F.lit(0))
    return (
        read.withColumn("earlier", earlier)
        .join(token_files.block_starts(spark, path), ["file", "block"])
        .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontaminate.find_benchmark_passages(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"), BENCHMARK_WINDOW
    )
    n_hit = decontaminate.hit_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    learn = "crc32(cast(doc_id AS string)) % 10 <> 0"
    scored = language_model.score_texts(_table(spark, root, "documents"), learn, MODEL_ORDER)
    return scored.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a model of three quarters of the labels."""
    docs = _table(spark, root, "documents")
    model = quality.fit(docs, _table(spark, root, "labels"), "quality", f"NOT {HELD_OUT}")
    score = quality.quality_score(F.col("text"), model)
    return docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack whole documents, measured in words and an end token, into sequences of fixed length.

    Near-duplicates, as ``near_duplicate_documents`` groups them, never share a sequence.
    """

    @F.arrow_udf("long")
    def length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([len(tokens(x.as_py())) + 1 for x in batch], pa.int64())

    bits = simhash.fingerprints(F.col("text"), SIMHASH_SHINGLE)
    measured = docs.select("doc_id", "source", bits.alias("bits"), length(F.col("text").cast("binary")).alias("n_tokens"))
    measured = materialise(measured, "packing-fingerprints")
    # One row for each fingerprint, so repeated documents are not multiplied.
    clusters = simhash.fingerprint_groups(measured, SIMHASH_MAX_BITS).select("bits", F.col("root").alias("cluster"))
    measured = measured.join(clusters, "bits")
    return packing.pack(measured, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in the training sequences."""
    return pack_documents(_table(spark, root, "documents"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training example of each of its participants."""
    return perspectives.render_perspectives(_table(spark, root, "conversations"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the url rules and what they imply for similar urls."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one, or an earlier place, already has."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents"))


def documents_of_usual_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like others of their language and source, by simple statistics."""
    return text_outliers.find_outliers(_table(spark, root, "documents"))


def hard_negative_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with one label in seven moved on to test against noise."""
    vectors = whole_vectors(_table(spark, root, "embeddings"), NEGATIVE_SCALE)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def coded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codes, with what that loses."""
    return vector_codes.compress(whole_vectors(_table(spark, root, "embeddings"), CODE_SCALE))
