"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def whole_vectors(rows: DataFrame, vector: str, most: float, keep: list[str]) -> tuple[DataFrame, int]:
    """The columns ``keep`` and ``vector``, as doubles, of rows with a whole vector, and the vectors' length.

    A vector is whole if it is neither null nor empty and holds no null, NaN or
    infinite component. Whole vectors of several lengths, or with components
    beyond ``most``, have no common result and raise an error. Without any whole
    vector the length is 0.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    whole = rows.where((F.size(x) > 0) & finite).select(*keep, x.alias(vector))
    size = F.size(vector)
    shortest, longest, largest = whole.agg(
        F.min(size), F.max(size), F.max(F.array_max(F.transform(vector, F.abs)))
    ).first()
    if shortest != longest:
        raise ValueError(f"vectors of {shortest} and of {longest} components cannot be compared")
    if longest and largest >= most:
        raise ValueError(f"vector component {largest} is too large; it must stay below {most}")
    return whole, longest or 0


def scaled(vectors: pa.Array) -> np.ndarray:
    """``floor(1024 * x)`` of every component, one row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1)
