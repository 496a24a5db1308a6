"""Enrichment of requests for quote with trade-history statistics.

``enrich`` adds every statistic and the liquidity flag to every request in
one plan.  Each metric group is computed once for the distinct
(match keys, as_of) of the requests and joined back, so the cost grows with
the data, not with a per-request loop, and one row comes out per row in.
The as-of date comes from each request, which makes results repeatable and
lets the same code backfill history or serve a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType

from quotewise.functions.periods import PERIODS, PREVIOUS_MONTH, PREVIOUS_WEEK, PREVIOUS_YEAR, TODAY, Bound
from quotewise.operators.metrics import (
    BIAS_COLUMNS,
    CUSTOMER_SECURITY,
    CUSTOMER_TRADER,
    CUSTOMER_TRADER_SECURITY,
    DEFAULT_LIQUIDITY_THRESHOLD,
    ENTITY_COUNT_COLUMNS,
    ENTITY_SECURITY,
    NO_TRADES,
    OVERALL_VOLUME_COLUMNS,
    SECURITY,
    SECURITY_VOLUME_COLUMNS,
    TradeHistory,
    _calendar_volumes,
    attach,
    bias_table,
    customer_success_column,
    customer_success_tables,
    entity_security_table,
    security_table,
    success_rate_table,
)
from quotewise.operators.range_statistics import RangeStatistic, Statistic, range_statistics, total
from quotewise.operators.range_sums import RangeSum, range_sums
from quotewise.session import materialize

METRIC_COLUMNS = [
    *ENTITY_COUNT_COLUMNS,
    "entity_volume_ytd",
    *SECURITY_VOLUME_COLUMNS,
    *OVERALL_VOLUME_COLUMNS,
    "vwap_week",
    *BIAS_COLUMNS,
    "success_pct",
    "customer_success_pct",
    "liquidity_trades",
    "is_liquid",
]


@dataclass(frozen=True)
class CustomMetric:
    """A user statistic added to every enriched request.

    name      output column (must not clash with an existing column)
    keys      request/trade columns that must be equal
    period    a period name from ``PERIODS`` or a (first day, last day) pair
    value     per-trade value to sum (``F.lit(1)`` counts trades)
    statistic a function of the distinct values in rising order and of how
              often each occurs (``range_statistics`` has some, such as
              ``median``), in place of the sum of ``value``
    aggregate any aggregate ``Column`` over the trades.  In calendar-aligned
              periods (today, previous week, month, year) each trade belongs
              to one period.  In the others it is copied for every requested
              day whose period holds it, so a ``statistic`` costs less there
    table     'trades', 'successful' or a DataFrame with the trade columns
    default   value for requests with no matching trade
    """

    name: str
    keys: Sequence[str]
    period: str | tuple[Bound, Bound]
    value: Column | None = None
    aggregate: Column | None = None
    statistic: Statistic | None = None
    table: str | DataFrame = "trades"
    default: object = None


_CALENDAR_UNIT = {TODAY: "day", PREVIOUS_WEEK: "week", PREVIOUS_MONTH: "month", PREVIOUS_YEAR: "year"}


def _unit_start(unit: str, d: Column) -> Column:
    return d if unit == "day" else F.trunc(d, unit)


def _metric_table(requests: DataFrame, history: TradeHistory, m: CustomMetric) -> DataFrame:
    facts = {"trades": history.trades, "successful": history.successful}.get(m.table) if isinstance(m.table, str) else m.table
    if facts is None:
        raise ValueError(f"unknown table {m.table!r}")
    keys = list(m.keys)
    if (m.value is None) == (m.aggregate is None):
        raise ValueError("give exactly one of value and aggregate")
    if m.value is not None:
        valued = facts.withColumn("_cm_v", m.value)
        fraction = isinstance(valued.schema["_cm_v"].dataType, FractionalType) and not isinstance(valued.schema["_cm_v"].dataType, DecimalType)
        if m.statistic or fraction:
            return range_statistics(valued, requests, keys, "_cm_v", [RangeStatistic(m.name, m.statistic or total, m.period)])
        daily = facts.where(F.col("trade_date").isNotNull()).groupBy(*keys, "trade_date").agg(F.sum(m.value).alias("_cm_v"))
        return range_sums(daily, requests, keys, [RangeSum(m.name, "_cm_v", m.period)])
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    pts = requests.where(not_null & F.col("as_of").isNotNull()).select(*keys, "as_of").distinct()
    if not isinstance(m.period, str) or m.period not in _CALENDAR_UNIT:
        first, last = PERIODS[m.period] if isinstance(m.period, str) else m.period
        ranges = pts.select(*keys, "as_of", first(F.col("as_of")).alias("_cm_first"), last(F.col("as_of")).alias("_cm_last"))
        held = facts.join(ranges, keys).where(F.col("trade_date").between(F.col("_cm_first"), F.col("_cm_last")))
        return held.groupBy(*keys, "as_of").agg(m.aggregate.alias(m.name))
    unit = _CALENDAR_UNIT[m.period]
    buckets = (
        facts.where(not_null & F.col("trade_date").isNotNull())
        .groupBy(*keys, _unit_start(unit, F.col("trade_date")).alias("_cm_start"))
        .agg(m.aggregate.alias(m.name))
    )
    start_fn = PERIODS[m.period][0]
    pts = pts.withColumn("_cm_start", start_fn(F.col("as_of")))
    return pts.join(buckets, keys + ["_cm_start"], "inner").select(*keys, "as_of", m.name)


def enrich(
    requests: DataFrame,
    trades: DataFrame,
    successful: DataFrame,
    liquidity_threshold: int = DEFAULT_LIQUIDITY_THRESHOLD,
    since: str | None = None,
    custom: Sequence[CustomMetric] = (),
    materialize_inputs: bool = False,
) -> DataFrame:
    """Add every statistic to every request.

    ``requests`` needs trader_id, entity_id, customer_id, security_id and
    as_of; all its columns are kept, in order, followed by ``METRIC_COLUMNS``
    and then any custom metrics.  ``since`` replaces 1 January as the start
    of the year-to-date volume.  With ``materialize_inputs`` the requests
    and both trade rollups are written to the checkpoint folder first, so
    the metric groups share one computation of each.
    """
    history = TradeHistory(trades, successful, materialize=materialize_inputs)
    if materialize_inputs:
        requests = materialize(requests)
    return enrich_with_history(requests, history, liquidity_threshold, since, custom)


def enrich_with_history(
    requests: DataFrame,
    history: TradeHistory,
    liquidity_threshold: int = DEFAULT_LIQUIDITY_THRESHOLD,
    since: str | None = None,
    custom: Sequence[CustomMetric] = (),
) -> DataFrame:
    """``enrich`` with trade rollups built once and shared, for example by
    every micro-batch of a stream or every chunk of a backfill."""
    zero = F.lit(0).cast("bigint")
    dated = ["as_of"]
    out = requests

    out = attach(
        out,
        entity_security_table(requests, history, since),
        ENTITY_SECURITY + dated,
        {c: zero for c in [*ENTITY_COUNT_COLUMNS, "entity_volume_ytd"]},
    )
    out = attach(
        out,
        range_sums(history.rollup, requests, CUSTOMER_SECURITY, _calendar_volumes("security_volume")),
        CUSTOMER_SECURITY + dated,
        {c: zero for c in SECURITY_VOLUME_COLUMNS},
    )
    out = attach(
        out,
        range_sums(history.rollup, requests, CUSTOMER_TRADER, _calendar_volumes("overall_volume")),
        CUSTOMER_TRADER + dated,
        {c: zero for c in OVERALL_VOLUME_COLUMNS},
    )
    out = attach(
        out,
        security_table(requests, history, liquidity_threshold),
        SECURITY + dated,
        {"vwap_week": F.lit(0.0), "liquidity_trades": zero, "is_liquid": F.lit(False)},
    )
    out = attach(
        out,
        bias_table(requests, history),
        CUSTOMER_TRADER_SECURITY + dated,
        {
            "bias_month": F.col("bias_month"),
            "bias_month_status": F.lit(NO_TRADES),
            "bias_week": F.col("bias_week"),
            "bias_week_status": F.lit(NO_TRADES),
        },
    )
    ok, total = customer_success_tables(history)
    # Keyed by as_of too, like every other group, so that a busy customer's
    # requests spread over many join partitions by day.
    pairs = (
        requests.where(F.col("customer_id").isNotNull() & F.col("trader_id").isNotNull() & F.col("as_of").isNotNull())
        .select(*CUSTOMER_TRADER, "as_of")
        .distinct()
        .join(total, "customer_id", "left")
        .join(ok, CUSTOMER_TRADER, "left")
        .select(*CUSTOMER_TRADER, "as_of", customer_success_column(F.col("_cs_ok"), F.col("_cs_all")).alias("customer_success_pct"))
    )
    out = attach(out, pairs, CUSTOMER_TRADER + dated, {"customer_success_pct": F.col("customer_success_pct")})
    # success_rate_table has exactly one row: a bounded broadcast.
    out = out.crossJoin(F.broadcast(success_rate_table(history)))

    existing = set(requests.columns) | set(METRIC_COLUMNS)
    for m in custom:
        if m.name in existing:
            raise ValueError(f"custom metric {m.name!r} clashes with an existing column")
        existing.add(m.name)
        default = F.lit(m.default) if m.default is not None else F.col(m.name)
        out = attach(out, _metric_table(requests, history, m), list(m.keys) + dated, {m.name: default})

    return out.select(*requests.columns, *METRIC_COLUMNS, *[m.name for m in custom])
