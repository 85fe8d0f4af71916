"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents with their
columns; the last returns the plan of the sequences. Between stages the documents are written to the
shared checkpoint folder, so a lost executor never reaches back beyond its stage.

Null texts count as empty. Documents may repeat, with equal or missing ids, and have more columns. Without documents
there are no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgate.llm import decontaminate, jobs, line_dedup, quality, simhash
from trailgate.llm.storage import broadcast_if_small, materialise


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted to all labels of these documents, does not reject."""
    model = quality.fit(docs, _table(spark, root, "labels"), "quality", "true")
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.LEAST_QUALITY)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines seen before; one that had nothing else goes."""
    cut = line_dedup.remove_repeated_lines(docs).where("lines_removed = 0 OR trim(text) <> ''")
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates. Each row counts by itself, whatever its id."""
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "near-duplicate-rows")
    groups = simhash.near_duplicates(rows, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_MAX_BITS, "_row")
    removed = materialise(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "near-duplicates")
    return rows.join(broadcast_if_small(removed), "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.without_contaminated(docs, _table(spark, root, "benchmark"), jobs.BENCHMARK_WINDOW)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every remaining document in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = _table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
