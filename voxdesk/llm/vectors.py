"""Vectors of an embedding table as arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: Column | str) -> Column:
    """True for vectors that have a direction: not null or empty, every
    component a finite number, and not all of them zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def stacked(column) -> np.ndarray:
    """A pandas column of equally long vectors as a matrix in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def directions(x: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that no square overflows."""
    if not x.size:
        return x
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))
