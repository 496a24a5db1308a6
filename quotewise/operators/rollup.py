"""Daily rollup of trade reports.

Every dated metric is a sum over whole days, so trades are first reduced to
one row per (day, security, entity, trader, customer).  The aggregation runs
map-side before the shuffle (partial aggregation), so a busy key costs one
row per day and task, not one row per trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ["trade_date", "security_id", "entity_id", "trader_id", "customer_id"]


def notional(qty: Column, px: Column) -> Column:
    """qty * px as a double, so any price fits; null unless both are present."""
    return qty.cast("double") * px


def _sum_long(c: Column) -> Column:
    """Sum of a long column: 0 without values, null if it does not fit."""
    return F.when(F.count(c) == 0, F.lit(0)).otherwise(F.try_sum(c)).cast("bigint")


def daily_rollup(trades: DataFrame) -> DataFrame:
    """One row per (trade_date, security_id, entity_id, trader_id, customer_id).

    Columns beyond the keys:
      trades        rows, whatever their quantity
      volume        sum of last_qty (0 if all null)
      priced_qty    sum of last_qty over rows that also have a price
      notional      sum of last_qty * last_px over rows with both
      buy_volume, sell_volume  sum of last_qty for side 1 and 2 (null if none)
      buy_rows, sell_rows      rows with side 1 or 2 and a quantity
    Rows without a trade date are left out.  A null security or customer is
    a group of its own.
    """
    qty, px, side = F.col("last_qty"), F.col("last_px"), F.col("side")
    has_qty = qty.isNotNull()
    return (
        trades.where(F.col("trade_date").isNotNull())
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("trades"),
            _sum_long(qty).alias("volume"),
            _sum_long(F.when(px.isNotNull(), qty)).alias("priced_qty"),
            F.coalesce(F.sum(notional(qty, px)), F.lit(0.0)).alias("notional"),
            F.try_sum(F.when(side == 1, qty)).cast("bigint").alias("buy_volume"),
            F.try_sum(F.when(side == 2, qty)).cast("bigint").alias("sell_volume"),
            F.count(F.when((side == 1) & has_qty, F.lit(1))).alias("buy_rows"),
            F.count(F.when((side == 2) & has_qty, F.lit(1))).alias("sell_rows"),
        )
    )


def trade_daily_rollup_view(rollup: DataFrame) -> DataFrame:
    """The published rollup columns."""
    return rollup.select(
        *ROLLUP_KEYS,
        "trades",
        "volume",
        "notional",
        "buy_volume",
        "sell_volume",
    )
