"""Sums of dated facts over per-row date ranges, without a range join.

Each request asks for sums over a handful of date ranges that depend on its
own as-of date.  A band join of requests to trades would pair every request
day of a key with every trade day of the same key; for a busy security that
is a quadratic number of pairs.  Instead we use prefix sums:

    sum over [start, end] = P(end) - P(start - 1),   P(x) = sum over dates <= x

Both the facts and the range boundaries are put in one table, hash
partitioned by the match keys, and a running sum ordered by date gives P at
every boundary row.  Facts are first summed per (keys, day), so the window
never sees more than one fact row per key and day.  Each boundary row carries
its period's index and a sign (+1 at the last day, -1 at the day before the
first), so a final aggregate by (keys, as_of) yields all range sums at once.
The aggregate reuses the window's partitioning.  Per key the window holds at
most one row per fact day plus two rows per period and requested as-of day,
so even a key that carries a third of all trades stays bounded by the
calendar.

Only facts that some range can reach take part: those between the earliest
first day and the latest last day, a filter that reaches the scan, and those
of requested keys.  Whole numbers are summed in 38 digits; a range whose sum
does not fit the measure's type gives null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from quotewise.functions.periods import PERIODS, Bound

_DATE = "_rs_date"
_KIND = "_rs_kind"  # 0 = fact row, 1 = boundary row
_PERIOD = "_rs_period"
_SIGN = "_rs_sign"
_WHOLE = DecimalType(38, 0)


@dataclass(frozen=True)
class RangeSum:
    """One output column: ``measure`` summed over ``period`` of each as-of."""

    name: str
    measure: str
    period: str | tuple[Bound, Bound]

    def bounds(self) -> tuple[Bound, Bound]:
        return PERIODS[self.period] if isinstance(self.period, str) else self.period


def range_sums(
    facts: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    outputs: Sequence[RangeSum],
    date_col: str = "trade_date",
    as_of_col: str = "as_of",
) -> DataFrame:
    """Sum fact measures over each point's date ranges.

    ``facts`` has the key columns, ``date_col`` and the measures (any numeric
    type; nulls add nothing).  ``points`` has the key columns and
    ``as_of_col``.  The result has one row per distinct non-null
    (keys, as_of) of ``points`` and one column per output; a range with no
    fact, or whose first day lies after its last, sums to 0.  Facts or
    points with a null key never match anything.
    """
    keys = list(keys)
    measures = sorted({o.measure for o in outputs})
    wide = {m: _WHOLE if isinstance(facts.schema[m].dataType, IntegralType) else facts.schema[m].dataType for m in measures}
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()

    pts = (
        points.where(not_null & F.col(as_of_col).isNotNull())
        .select(*keys, F.col(as_of_col).alias(as_of_col))
        .distinct()
    )

    # Distinct periods, each evaluated once per point; a boundary row carries
    # its date, the index of its period and +1 (last day) or -1 (day before
    # the first).  An empty period (first day after last) gets sign 0.
    periods: list[tuple[Bound, Bound]] = []
    index_of: list[int] = []
    for out in outputs:
        b = out.bounds()
        if b not in periods:
            periods.append(b)
        index_of.append(periods.index(b))
    d = F.col(as_of_col)
    bounded = pts.select(
        *keys,
        as_of_col,
        *[col for i, (s_fn, e_fn) in enumerate(periods) for col in (s_fn(d).alias(f"_rs_s{i}"), e_fn(d).alias(f"_rs_e{i}"))],
    )
    structs = []
    for i in range(len(periods)):
        first, last = F.col(f"_rs_s{i}"), F.col(f"_rs_e{i}")
        live = first <= last
        structs.append(F.struct(last.alias(_DATE), F.lit(i).alias(_PERIOD), F.when(live, 1).otherwise(0).alias(_SIGN)))
        structs.append(F.struct(F.date_sub(first, 1).alias(_DATE), F.lit(i).alias(_PERIOD), F.when(live, -1).otherwise(0).alias(_SIGN)))
    bound_rows = bounded.select(*keys, as_of_col, F.inline(F.array(*structs))).select(
        *keys,
        _DATE,
        F.lit(1).alias(_KIND),
        as_of_col,
        _PERIOD,
        _SIGN,
        *[F.lit(None).cast(wide[m]).alias(m) for m in measures],
    )

    # One row per (keys, day) before the window: the grouping shuffle spreads
    # a busy key over many tasks by day, and the window then holds at most
    # one fact row per calendar day of the key.
    reach = bounded.select(
        F.explode(F.array(*[F.col(f"_rs_s{i}") for i in range(len(periods))])).alias("first"),
        F.greatest(F.lit(None).cast("date"), *[F.col(f"_rs_e{i}") for i in range(len(periods))]).alias("last"),
    )
    within = F.col(date_col).between(reach.agg(F.min("first")).scalar(), reach.agg(F.max("last")).scalar())
    daily = (
        facts.where(not_null & within)
        .groupBy(*keys, F.col(date_col).alias(_DATE))
        .agg(*[F.sum(F.col(m).cast(wide[m])).cast(wide[m]).alias(m) for m in measures])
    )
    if keys:
        daily = daily.join(pts.select(*keys).distinct(), keys, "left_semi")
    fact_rows = daily.select(
        *keys,
        _DATE,
        F.lit(0).alias(_KIND),
        F.lit(None).cast(points.schema[as_of_col].dataType).alias(as_of_col),
        F.lit(-1).alias(_PERIOD),
        F.lit(0).alias(_SIGN),
        *[F.col(m) for m in measures],
    )

    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(_DATE), F.col(_KIND))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = fact_rows.unionByName(bound_rows).select(
        *keys,
        _KIND,
        as_of_col,
        _PERIOD,
        _SIGN,
        *[F.coalesce(F.sum(m).over(w), F.lit(0).cast(wide[m])).alias(f"_rs_p_{m}") for m in measures],
    )
    aggs = [
        F.coalesce(
            F.sum(F.when(F.col(_PERIOD) == i, F.col(_SIGN) * F.col(f"_rs_p_{out.measure}"))),
            F.lit(0),
        ).try_cast(facts.schema[out.measure].dataType).alias(out.name)
        for i, out in zip(index_of, outputs)
    ]
    return running.where(F.col(_KIND) == 1).groupBy(*keys, as_of_col).agg(*aggs)
