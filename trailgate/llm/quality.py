"""Quality scores of whole documents from an attention model over their passages.

The model is fitted where the job starts, on a bounded sample of labelled documents: at most
``MAX_TRAINING`` of them, in the order of a hash of their id. Every passage of a document counts, in training and in
scoring. Only the text is an input.

Null texts count as empty, which is one empty passage with a score like any other. Labels that are
null, or of documents that do not exist, are ignored; of several labels of one document the lower
counts. Without labels every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.llm.passage_model import FEATURES, PassageModel, passage_features, slices, train

MAX_TRAINING = 6000


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: str) -> PassageModel | None:
    """Fit to ``labels`` (doc_id and a 0/1 column ``label``), using only rows for which ``usable`` holds."""
    chosen = (
        labels.where(usable)
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING)
    )

    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for text in batch:
                found = np.concatenate([passage_features(parts)[0] for _, parts in slices([text.as_py() or b""])])
                out.append(found.astype(np.float16).tobytes())
            yield pa.array(out, pa.binary())

    # The sample has a fixed largest size, so it can be sent to every task.
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "label", features("text").alias("features")).toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(x.as_buffer(), np.float16).reshape(-1, FEATURES).astype(np.float32) for x in rows["features"]]
    return train(bags, rows["label"].to_numpy())


def quality_score(text: Column, model: PassageModel | None) -> Column:
    """Column expression: probability that a text would be labelled 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch]
            yield pa.array(model.score(texts) if texts else [], pa.float64())

    return score(text.cast("binary")) if model else F.lit(0.5)
