"""Seeded synthetic trade reports from the counterparty and instrument lists.

Every pair of one counterparty row and one instrument row gets 1 to 14
trades.  All random draws are hashes of (seed, the pair's values, the
occurrence of identical list rows, the trade number, the draw), so the
output does not depend on partitioning, task order or retries.

The expansion is the product of the two static lists (it is what the
generator is for), so its size is fixed by the list sizes and the optional
row limits, never by trade history.  Short lists would fit one task each, and
so would their product; both are dealt out first, so that all cores share it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.periods import utc_date

# Fixed fields of a generated trade capture report.
MSG_TYPE = 35
PREVIOUSLY_REPORTED = "N"
SECURITY_ID_SOURCE = 4
NO_SIDES = 1
CURRENCY = "EUR"

QTY_STEP = 50_000
MAX_TRADES_PER_PAIR = 14
PRICE_SPREAD = 0.5
WINDOW_SECONDS = 365 * 24 * 3600

_LONG_MAX = 9_223_372_036_854_775_807
_U53 = 2**53

SYNTHETIC_COLUMNS = [
    "trader_id", "entity_id", "msg_type", "trade_report_id", "previously_reported", "security_id",
    "security_id_source", "last_qty", "last_px", "trade_date", "transact_time", "no_sides", "side",
    "order_id", "currency",
]


def _first_rows(df: DataFrame, n: int | None, order: list[str]) -> DataFrame:
    if n is None:
        return df
    return df.orderBy(*order).limit(n)


def _with_occurrence(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Number identical rows 1, 2, ... so repeated list rows make distinct pairs."""
    w = Window.partitionBy(*cols).orderBy(*cols)
    return df.withColumn(name, F.row_number().over(w))


def _dealt_out(df: DataFrame) -> DataFrame:
    """Rows spread evenly over the session's shuffle partitions.

    Which side of the product keeps its partitions depends on the sizes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def synthetic_trades(
    counterparties: DataFrame,
    instruments: DataFrame,
    seed: int,
    end_time: str,
    counterparty_limit: int | None = None,
    instrument_limit: int | None = None,
) -> DataFrame:
    """Generate trade reports.

    ``counterparties`` has trader_id and entity_id; ``instruments`` has isin
    and price (rows with a null price are skipped).  ``end_time`` is an ISO
    timestamp, in UTC unless it names an offset; trades fall in the 365 days before it.  The limits keep
    the first N rows of each list in id order.
    """
    cps = _first_rows(counterparties.select("trader_id", "entity_id"), counterparty_limit, ["trader_id", "entity_id"])
    ins = _first_rows(
        instruments.where(F.col("price").isNotNull()).select("isin", "price"), instrument_limit, ["isin", "price"]
    )
    cps = _with_occurrence(cps, ["trader_id", "entity_id"], "_cp_occ")
    ins = _with_occurrence(ins, ["isin", "price"], "_in_occ")
    pairs = _dealt_out(cps).crossJoin(_dealt_out(ins))

    def draw(k: int, *extra: Column) -> Column:
        return F.xxhash64(
            F.lit(seed), F.col("trader_id"), F.col("entity_id"), F.col("_cp_occ"), F.col("isin"),
            F.col("price"), F.col("_in_occ"), *extra, F.lit(k),
        )

    def uniform(k: int) -> Column:
        return F.pmod(draw(k, F.col("_i")), F.lit(_U53)).cast("double") / F.lit(float(_U53))

    n = (F.pmod(draw(0), F.lit(MAX_TRADES_PER_PAIR)) + 1).cast("int")
    trades = pairs.select("*", F.explode(F.sequence(F.lit(1), n)).alias("_i"))
    end = dt.datetime.fromisoformat(end_time)
    end_seconds = int((end if end.tzinfo else end.replace(tzinfo=dt.UTC)).timestamp())
    offset = F.floor(uniform(1) * WINDOW_SECONDS).cast("long")
    ts = F.timestamp_seconds(F.lit(end_seconds) - offset)
    px = F.col("price") + (uniform(2) * 2 - 1) * PRICE_SPREAD
    return trades.select(
        F.col("trader_id").cast("bigint").alias("trader_id"),
        F.col("entity_id").cast("bigint").alias("entity_id"),
        F.lit(MSG_TYPE).cast("int").alias("msg_type"),
        F.pmod(draw(3, F.col("_i")), F.lit(_LONG_MAX)).alias("trade_report_id"),
        F.lit(PREVIOUSLY_REPORTED).alias("previously_reported"),
        F.col("isin").alias("security_id"),
        F.lit(SECURITY_ID_SOURCE).cast("int").alias("security_id_source"),
        ((F.pmod(draw(4, F.col("_i")), F.lit(10)) + 1) * QTY_STEP).cast("bigint").alias("last_qty"),
        ((px * 1000).cast("long") / F.lit(1000.0)).alias("last_px"),
        utc_date(ts).alias("trade_date"),
        ts.alias("transact_time"),
        F.lit(NO_SIDES).cast("int").alias("no_sides"),
        (F.pmod(draw(5, F.col("_i")), F.lit(2)) + 1).cast("bigint").alias("side"),
        F.pmod(draw(6, F.col("_i")), F.lit(_LONG_MAX)).alias("order_id"),
        F.lit(CURRENCY).alias("currency"),
    )
