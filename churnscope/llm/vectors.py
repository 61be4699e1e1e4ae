"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` (array of double) and ``columns`` of the rows
    that can be compared.

    Left out are rows without an id, and vectors that are NULL, all zero or
    hold NULL or non-finite components. Of rows that share an id the smallest
    vector counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = table.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))
    one = good.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    row = one.agg(F.min(F.struct(x.cast("array<double>").alias("embedding"), *columns)).alias("row"))
    return row.select("vec_id", "row.*")


def by_length(vectors: DataFrame, column: str) -> list[DataFrame]:
    """``vectors`` as one table for each length of the arrays in ``column``,
    as only equally long vectors can be compared."""
    sizes = vectors.select(F.size(column).alias("size")).distinct().collect()
    if len(sizes) < 2:
        return [vectors]
    return [vectors.where(F.size(column) == size) for (size,) in sorted(sizes)]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def table_of(schema: dict[str, pa.DataType], columns: list[np.ndarray]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], names=list(schema))
