"""Trades and volume in each reporting period of each as-of date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.periods import PERIODS
from quotewise.operators.range_sums import RangeSum, range_sums


def period_totals(as_of_dates: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per as_of and period: bounds, trades and volume in it.

    Trades are first reduced to one row per day (map-side partial
    aggregation), so the range sums run over a calendar-sized table.
    """
    daily = (
        trades.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("last_qty"), F.lit(0)).cast("bigint").alias("volume"))
    )
    outs = []
    for p in PERIODS:
        outs += [RangeSum(f"t_{p}", "trades", p), RangeSum(f"v_{p}", "volume", p)]
    sums = range_sums(daily, as_of_dates.select("as_of"), [], outs)
    rows = []
    d = F.col("as_of")
    for p, (start, end) in PERIODS.items():
        rows.append(
            F.struct(
                F.lit(p).alias("period"),
                start(d).alias("period_start"),
                end(d).alias("period_end"),
                F.col(f"t_{p}").alias("trades"),
                F.col(f"v_{p}").alias("volume"),
            )
        )
    return sums.select("as_of", F.explode(F.array(*rows)).alias("r")).select("as_of", "r.*")


def trades_in_period(trades: DataFrame, as_of: str, period: str) -> DataFrame:
    """Trades of one period of a given as-of date.

    The bounds are literal dates, so the filter reaches the Parquet scan
    (and partition pruning when trades are stored by trade_date).
    """
    start, end = PERIODS[period]
    d = F.lit(as_of).cast("date")
    return trades.where(F.col("trade_date").between(start(d), end(d)))
