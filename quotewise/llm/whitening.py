"""Whitening of embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first, so every distinct vector is multiplied once
however many rows hold it.  Its number of rows, or one, is its weight in the
covariance.  Tasks add up weighted products of centred vectors, and only these
sums, one matrix of the vectors' dimensions a task, are gathered.  The distinct
vectors are then projected on the covariance's eigenvectors, and the result is
joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.vectors import matrix, usable_vectors
from quotewise.session import materialize

#: Entries count in whole steps of 1/1024, from this number on; those beyond
#: 2**62 steps count as that.
STEPS, ORIGIN, MOST = 1024, 100_000, float(2**62)
COMPONENTS = 8
#: A component with less than this share of the largest variance is constant, but
#: for rounding.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What is learned from the vectors: the mean is ``middle + rest / count``."""

    count: int
    middle: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.middle) - self.rest / self.count

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``count`` squared, exactly."""
        away = steps - self.middle
        if int(np.abs(away).max(initial=0)) ** 2 >= 2**62 // (away.shape[1] * max(1, self.count)):
            away = away.astype(object)
        squares, mixed = (away * away).sum(axis=1), away @ self.rest
        own = sum(int(t) ** 2 for t in self.rest)
        exact = [self.count**2 * int(a) - 2 * self.count * int(b) + own for a, b in zip(squares, mixed)]
        return [d if d < 2**63 else None for d in exact]


def _integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _covariance(vectors: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], count: int) -> np.ndarray:
    """Covariance of the rows that ``centred`` makes of a batch, each with the
    batch's ``weight``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = centred(batch)
            part = rows.T @ (batch.column("weight").to_numpy()[:, None] * rows)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(products, "line INT, products ARRAY<DOUBLE>")
    entries = parts.select("line", F.posexplode("products").alias("at", "product")).groupBy("line", "at").agg(F.sum("product").alias("product"))
    sums = np.array([entry["product"] for entry in entries.orderBy("line", "at").collect()])
    side = round(len(sums) ** 0.5)
    return sums.reshape(side, side) / count


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Learn from ``steps, weight``, one row per distinct vector; None without
    rows."""
    of_entries = distinct.select("weight", F.posexplode("steps").alias("at", "step")).groupBy("at")
    sums = of_entries.agg(F.sum(F.col("step").cast("decimal(20,0)") * F.col("weight").cast("decimal(18,0)")).alias("total"), F.sum("weight").alias("n"))
    sums = sums.orderBy("at").collect()
    if not sums:
        return None
    count = sums[0]["n"]
    middle = [(2 * int(entry["total"]) + count) // (2 * count) for entry in sums]
    rest = np.array([int(entry["total"]) - count * m for entry, m in zip(sums, middle)])
    mean = Whitening(count, np.array(middle), rest, np.empty(0), np.empty(0), 0.0)
    covariance = _covariance(distinct, lambda batch: mean.centred(_integers(batch.column("steps"))), count)
    variances, directions = np.linalg.eigh(covariance)
    return mean._replace(directions=directions[:, ::-1], variances=variances[::-1], total_variance=float(np.trace(covariance)))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``vectors`` with usable vectors, one row per component of each, plus

    * ``component``: from 1, by falling variance, at most ``components``
    * ``n``: vectors that the covariance is over, equal ones counted as often as
      they occur or, without ``count_copies``, once
    * ``deviation``: squared distance from the mean times ``n`` squared, in
      steps of 1/1024; null beyond 64 bits
    * ``whitened``: the vector's value in the component; null for a component
      without variance, as when all vectors are equal
    * ``explained``: the component's share of all variance, 0 without any
    * ``identity_error``: largest entry of the covariance of all whitened values
      minus the identity; the same in all rows, null without any variance

    Rows with another vector (null, not finite, of another length) are left out.
    Repeated rows are all returned.  An empty table gives an empty result.
    Columns of these names in ``vectors`` are replaced.
    """
    made = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [name for name in vectors.columns if name not in made]
    step = F.transform(column, lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(MOST)), F.lit(-MOST))) + ORIGIN)
    rows = usable_vectors(vectors.select(*kept), column).withColumn("_steps", step)
    distinct = materialize(rows.groupBy(F.col("_steps").alias("steps")).agg(F.count(F.lit(1)).alias("weight")))
    if not count_copies:
        distinct = distinct.withColumn("weight", F.lit(1).cast("bigint"))
    model = fit_whitening(distinct)
    if model is None:
        nothing = "component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
        return rows.select(*kept, F.from_json(F.lit("{}"), nothing).alias("_made")).select(*kept, "_made.*").limit(0)

    shown = min(components, len(model.variances))
    live = int((model.variances[:shown] > LEAST_VARIANCE * max(model.variances[0], 0)).sum())
    scaled = model.directions[:, :live] / np.sqrt(model.variances[:live])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _integers(batch.column("steps"))
            values = pa.array(list(model.centred(steps) @ scaled), pa.list_(pa.float64()))
            columns = [batch.column("steps"), batch.column("weight"), values, pa.array(model.deviations(steps), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["steps", "weight", "values", "deviation"])

    projected = materialize(distinct.mapInArrow(project, "steps ARRAY<BIGINT>, weight BIGINT, values ARRAY<DOUBLE>, deviation BIGINT"))
    error = None
    if live:
        spread = _covariance(projected, lambda batch: matrix(batch.column("values")), model.count)
        error = float(np.abs(spread - np.eye(live)).max())
    shares = model.variances[:shown] / model.total_variance if live else np.zeros(shown)
    numbered = F.array(*[F.struct(F.lit(k + 1).alias("component"), F.lit(float(share)).alias("explained")) for k, share in enumerate(shares)])
    found = projected.select(F.col("steps").alias("_steps"), F.col("values").alias("_values"), F.col("deviation").alias("_deviation"))
    return (
        rows.join(found, "_steps")
        .select(*kept, "_values", "_deviation", F.inline(numbered))
        .select(
            *kept,
            "component",
            F.lit(model.count).cast("bigint").alias("n"),
            F.col("_deviation").alias("deviation"),
            F.get("_values", F.col("component") - 1).alias("whitened"),
            "explained",
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
