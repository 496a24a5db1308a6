"""Any statistic of a value over date ranges that differ from request to request.

Sums over ranges come from running totals (``range_sums``).  A median or another
statistic does not, and gathering the trades of every range would copy a trade for up
to a year of requests.  Here the facts are first counted by key, day and value.  A
task then takes one key and the requests of one stretch of time, reads the counts
these can reach once, sorted by value, and selects the days of each range.  A stretch
is about as long as the longest period, so a count goes to two or three tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.periods import PERIODS, Bound

STRETCH_DAYS = 366

#: From the distinct values in rising order and how often each occurs.
Statistic = Callable[[np.ndarray, np.ndarray], float]


def lowest(values: np.ndarray, counts: np.ndarray) -> float:
    return values[0]


def highest(values: np.ndarray, counts: np.ndarray) -> float:
    return values[-1]


def median(values: np.ndarray, counts: np.ndarray) -> float:
    """The middle value, or the mean of the two middle ones."""
    ends = np.cumsum(counts)
    low, high = np.searchsorted(ends, [(ends[-1] - 1) // 2, ends[-1] // 2], "right")
    return values[low] if low == high else (values[low] + values[high]) / 2


def total(values: np.ndarray, counts: np.ndarray) -> float:
    """The sum, without the rounding that adding one by one would bring."""
    return math.fsum(values * counts)


@dataclass(frozen=True)
class RangeStatistic:
    """One output column: ``statistic`` over ``period`` of each as-of date."""

    name: str
    statistic: Statistic
    period: str | tuple[Bound, Bound]

    def bounds(self) -> tuple[Bound, Bound]:
        return PERIODS[self.period] if isinstance(self.period, str) else self.period


def range_statistics(
    facts: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    outputs: Sequence[RangeStatistic],
    date_col: str = "trade_date",
    as_of_col: str = "as_of",
) -> DataFrame:
    """One row per distinct (keys, as_of) of ``points`` without nulls, with a double
    for each output; null where the range holds no fact.

    Facts with a null key or date and null or NaN values are left out.  A task holds the distinct
    (day, value) pairs of one key over about two years.
    """
    keys = list(keys)
    asked = points.dropna(subset=[*keys, as_of_col]).select(*keys, as_of_col).distinct()
    as_of = F.col(as_of_col)
    firsts, lasts = ([f"_{side}{k}" for k in range(len(outputs))] for side in ("first", "last"))
    for output, first, last in zip(outputs, firsts, lasts):
        start, end = output.bounds()
        asked = asked.withColumn(first, F.unix_date(start(as_of))).withColumn(last, F.unix_date(end(as_of)))
    asked = asked.withColumn("_stretch", F.floor(F.unix_date(as_of) / STRETCH_DAYS))

    reach = asked.groupBy(*keys, (F.col("_stretch") + 0).alias("_near")).agg(
        F.min(F.least(*firsts, F.lit(2**31 - 1))).alias("_from"), F.max(F.greatest(*lasts, F.lit(-(2**31)))).alias("_to")
    )
    counted = (
        facts.dropna(subset=[*keys, date_col, value])
        .groupBy(*keys, F.unix_date(date_col).alias("_day"), F.col(value).cast("double").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    # Every stretch with counts also has requests.
    reached = counted.join(reach, keys).where(F.col("_day").between(F.col("_from"), F.col("_to"))).drop("_from", "_to")

    statistics = [output.statistic for output in outputs]

    def compute(requests: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("_value")
        day, values, counts = (known[name].to_numpy() for name in ("_day", "_value", "_count"))
        out = requests[[*keys, as_of_col]].copy()
        for statistic, output, first, last in zip(statistics, outputs, firsts, lasts):
            found = []
            for start, end in zip(requests[first].to_numpy(), requests[last].to_numpy()):
                within = (day >= start) & (day <= end)
                found.append(float(statistic(values[within], counts[within])) if within.any() else None)
            out[output.name] = pd.Series(found, index=out.index, dtype=object)
        return out

    schema = asked.select(*keys, as_of_col, *[F.lit(None).cast("double").alias(output.name) for output in outputs]).schema
    near = reached.groupBy(*keys, "_near")
    return asked.groupBy(*keys, "_stretch").cogroup(near).applyInPandas(compute, schema)
