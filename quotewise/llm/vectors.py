"""Embedding vectors as matrices: which ones are usable, and how to read them.

A vector is usable if it is not null, holds no null, infinite or NaN entry, and
has as many entries as most vectors of its table; of equally common lengths the
larger counts.  Operators on vectors leave out all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FINITE = float(np.finfo(np.float64).max)


def _is_complete(vector: Column) -> Column:
    """Whether all entries are finite numbers.  NaN is larger than any number."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= _FINITE, F.lit(False)))


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector in ``column`` is usable."""
    complete = rows.where(_is_complete(F.col(column)))
    lengths = complete.groupBy(F.size(column).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return complete.where(F.size(column) == (common.length if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
