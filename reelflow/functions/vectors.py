"""Vector arithmetic on ``array<float>`` columns, in double precision.

These JVM-side expressions serve joins of rows to vectors (predictions,
losses).  Ranking many vectors against many is done block-wise with NumPy
in ``reelflow.operators.knn``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of element products, each element widened to double first."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)
