"""Vector columns: which rows hold usable vectors, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components; false for null."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def width_of(rows: DataFrame, vector: str) -> int:
    """Components of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    rows = np.zeros((len(lists), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
