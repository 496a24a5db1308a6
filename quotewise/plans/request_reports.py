"""Reports over the request flow: daily volumes, rejects, entity flow,
top securities, heavy customers, illiquid demand and quoted-price gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.periods import month_start, utc_date, week_start
from quotewise.operators.metrics import TradeHistory, with_security_liquidity, with_security_vwap
from quotewise.sources.requests import classify_lines, is_buy, is_sell


def rfq_daily_summary(lines: DataFrame) -> DataFrame:
    """Per as-of day: lines, accepted, rejected, sides, customers, securities, quantity."""
    c = classify_lines(lines).select("line_id", "as_of", "reason", "side", "customer_id", "security_id", "quantity")
    one = c.dropDuplicates(["line_id"])
    ok = F.col("reason").isNull()
    return one.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count(F.when(ok & is_buy(F.col("side")), F.lit(1))).alias("buys"),
        F.count(F.when(ok & is_sell(F.col("side")), F.lit(1))).alias("sells"),
        F.count(F.when(ok & ~is_buy(F.col("side")) & ~is_sell(F.col("side")), F.lit(1))).alias("other_side"),
        F.countDistinct(F.when(ok, F.col("customer_id"))).alias("customers"),
        F.countDistinct(F.when(ok, F.col("security_id"))).alias("securities"),
        F.try_sum(F.when(ok, F.col("quantity"))).alias("requested_qty"),
    )


def rfq_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Rejected lines per as-of day and reason, with the first line id."""
    return rejects.groupBy(utc_date(F.col("received_at")).alias("as_of"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")
    )


def rfq_weekly_entity_flow(requests: DataFrame) -> DataFrame:
    """Weekly requests, buy/sell counts and quantities, and notional per entity."""
    b, s = is_buy(F.col("side")), is_sell(F.col("side"))
    q = F.col("quantity")
    notional = q.cast("double") * F.col("price")
    return requests.groupBy("entity_id", week_start(F.col("as_of")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(b, F.lit(1))).alias("buy_requests"),
        F.count(F.when(s, F.lit(1))).alias("sell_requests"),
        F.try_sum(F.when(b, q)).alias("buy_qty"),
        F.try_sum(F.when(s, q)).alias("sell_qty"),
        F.sum(notional).cast("double").alias("notional"),
    )


def rfq_top_securities_month(requests: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most requested securities of each calendar month."""
    counts = (
        requests.where(F.col("security_id").isNotNull())
        .groupBy(month_start(F.col("as_of")).alias("month_start"), "security_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("month_start").orderBy(F.col("requests").desc(), F.col("security_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month_start", F.col("rank").cast("int"), "security_id", "requests")
    )


def rfq_heavy_customers(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers sending more than ``share`` of a month's accepted requests.

    Counts are exact: a (month, customer) count is partially aggregated
    before the shuffle, so the cost is one small shuffle whatever the skew.
    The result meets the approximate report's error bounds with no error.
    """
    per = requests.groupBy(month_start(F.col("as_of")).alias("month_start"), "customer_id").agg(F.count(F.lit(1)).alias("requests"))
    totals = requests.groupBy(month_start(F.col("as_of")).alias("month_start")).agg(F.count(F.lit(1)).alias("requests_in_month"))
    return (
        per.join(totals, "month_start")
        .where(F.col("requests") > F.lit(share) * F.col("requests_in_month"))
        .select("month_start", "customer_id", "requests", "requests_in_month")
    )


def rfq_illiquid_share(requests: DataFrame, history: TradeHistory, threshold: int = 3) -> DataFrame:
    """Per as-of day: requests and how many asked for an illiquid security."""
    flagged = with_security_liquidity(requests, history, threshold)
    return flagged.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("is_liquid"), F.lit(1))).alias("illiquid"),
    ).select("as_of", "requests", "illiquid", (F.lit(100.0) * F.col("illiquid") / F.col("requests")).alias("illiquid_pct"))


def rfq_price_vs_vwap(requests: DataFrame, history: TradeHistory) -> DataFrame:
    """Quoted price against the security's previous-week VWAP."""
    v = with_security_vwap(requests, history)
    has = F.col("vwap_week") != 0.0
    diff = F.when(has, F.col("price") - F.col("vwap_week"))
    return v.select("line_id", "price", "vwap_week", diff.alias("difference"), F.when(has, diff / F.col("vwap_week")).alias("relative"))
