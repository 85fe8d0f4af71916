"""Vectors of whole numbers, so that sums and comparisons are exact and ties are real."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, label, vector) with each component x of a vector as floor(scale * x).

    Rows without a vector or id, and those with a null, infinite or undefined component, are left out. Of
    rows that share an id, the first in the order of label and vector counts. Products stay exact up to 2^26
    in a component; a larger one fails the job instead of being cut.
    """

    def component(x: Column) -> Column:
        x = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit("a vector has a component too large for exact products")).cast("int")
        return F.when(F.abs(x) <= 1 << 26, x.cast("int")).otherwise(too_large)

    whole = F.col(vector).isNotNull() & F.col(id_column).isNotNull()
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    usable = rows.where(whole & finite).select(
        F.col(id_column).alias("vec_id"), F.struct(F.col(label).alias("label"), F.transform(vector, component).alias("vector")).alias("row")
    )
    return usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")
