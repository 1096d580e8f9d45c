"""Embeddings as vectors of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LARGEST = 1 << 31


def whole_vectors(rows: DataFrame, scale: int, shift: int = 0, vector_col: str = "embedding") -> DataFrame:
    """``rows`` with column ``x``: ``floor(scale * c) + shift`` for each component ``c``.

    Only rows with a usable vector remain: not NULL or empty, as long as most
    others, and with every component finite and its ``x`` below 2^31.
    """
    limit = (LARGEST - abs(shift)) / scale
    usable = rows.where(F.forall(vector_col, lambda c: F.abs(c.cast("double")) < limit) & (F.size(vector_col) > 0))
    length = usable.agg(F.mode(F.size(vector_col), deterministic=True)).first()[0]
    return usable.where(F.size(vector_col) == F.lit(length)).withColumn(
        "x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + shift))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
