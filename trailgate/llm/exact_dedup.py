"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted by digest. A batch
of documents is reduced to one candidate per digest, anti-joined with the index bucket by bucket (the
index side is never shuffled), and the digests that were new are appended.

Texts are equal when they are identical after lower-casing A-Z. Nulls count as empty texts. Within a
batch the row with the largest id stays; a text already in the index keeps its first entry, so what
was published once is never replaced. A document repeated under one id is one document: all its rows
get the same answer and each counts towards the group. Rows without an id can only stay for a text
that no row with an id has. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z, as lowercase hex."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded, 256)


class DigestIndex:
    """One row per distinct text ever added: ``digest`` and the ``keep_id`` of the row that stays.

    ``path`` is the folder of the table; reopening it with the same number of buckets continues it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self.name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, candidates: DataFrame) -> None:
        """Add the candidates (digest, keep_id; one row per digest) whose digest is not indexed yet."""
        fresh = candidates.join(self.entries().hint("merge"), "digest", "left_anti")
        # The anti-join's input feeds the write of the table it reads, so it is finished first.
        fresh = materialise(fresh.select("digest", "keep_id"), "digest-batch")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``docs`` to ``index`` and tell for each row which id stays.

    Returns doc_id, keep_id, group_size (rows of this batch with the text), kept, text_sha256.
    """
    signed = materialise(
        docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text)).alias("digest")), "digests"
    )
    groups = signed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups)
    # Each group is one row here, so a text with very many copies is skewed on one side of the join
    # only, where adaptive execution splits it.
    staying = groups.drop("keep_id").join(index.entries(), "digest")
    return signed.join(staying, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
