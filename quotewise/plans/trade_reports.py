"""Market and client reports over the trade reports.

All reports are grouped aggregations with map-side partial aggregation.
Exact medians are computed from (group, price) counts and a running count,
so a busy security never has to hold all its prices in one task; approximate
quantiles and distinct counts use Spark's mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.periods import month_start, week_start
from quotewise.operators.metrics import bias_ratio, bias_status
from quotewise.operators.rollup import notional


def _nn(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _vwap(notional: Column, qty: Column) -> Column:
    return F.when(qty != 0, notional.cast("double") / qty.cast("double"))


def security_daily_stats(trades: DataFrame) -> DataFrame:
    """Per security and day: trades, volume, VWAP, price range, side volumes, customers."""
    qty, px, side = F.col("last_qty"), F.col("last_px"), F.col("side")
    priced = qty.isNotNull() & px.isNotNull()
    return (
        trades.where(_nn("security_id", "trade_date"))
        .groupBy("security_id", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.try_sum(qty).alias("volume"),
            F.sum(notional(qty, px)).alias("_notional"),
            F.try_sum(F.when(priced, qty)).alias("_priced_qty"),
            F.min(px).alias("min_px"),
            F.max(px).alias("max_px"),
            F.try_sum(F.when(side == 1, qty)).alias("buy_volume"),
            F.try_sum(F.when(side == 2, qty)).alias("sell_volume"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .select(
            "security_id", "trade_date", "trades", "volume",
            _vwap(F.col("_notional"), F.col("_priced_qty")).alias("vwap"),
            "min_px", "max_px", "buy_volume", "sell_volume", "customers",
        )
    )


def security_weekly_vwap(trades: DataFrame) -> DataFrame:
    """VWAP of every security for every Monday-to-Sunday week."""
    qty, px = F.col("last_qty"), F.col("last_px")
    return (
        trades.where(_nn("security_id", "trade_date", "last_qty", "last_px"))
        .groupBy("security_id", week_start(F.col("trade_date")).alias("week_start"))
        .agg(F.try_sum(qty).alias("volume"), F.sum(notional(qty, px)).alias("_notional"))
        .select("security_id", "week_start", "volume", _vwap(F.col("_notional"), F.col("volume")).alias("vwap"))
    )


def security_liquidity_calendar(successful: DataFrame, threshold: int = 3) -> DataFrame:
    """Trailing seven-day successful trade count per security and day.

    Daily counts are spread over the seven days whose trailing window they
    fall in (a fixed sevenfold expansion of a daily table), then summed.
    """
    daily = (
        successful.where(_nn("security_id", "trade_date"))
        .groupBy("security_id", "trade_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = daily.select(
        "security_id", "n", F.explode(F.sequence(F.col("trade_date"), F.date_add("trade_date", 6))).alias("day")
    )
    return (
        spread.groupBy("security_id", "day")
        .agg(F.sum("n").cast("bigint").alias("liquidity_trades"))
        .select("security_id", "day", "liquidity_trades", (F.col("liquidity_trades") >= threshold).alias("is_liquid"))
    )


def customer_monthly_bias(successful: DataFrame) -> DataFrame:
    """Buy/sell bias of every customer, trader and security per calendar month."""
    qty, side = F.col("last_qty"), F.col("side")
    agg = (
        successful.where(_nn("customer_id", "security_id", "trade_date", "last_qty"))
        .groupBy("customer_id", "security_id", "trader_id", month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.try_sum(F.when(side == 1, qty)).alias("buy_volume"),
            F.try_sum(F.when(side == 2, qty)).alias("sell_volume"),
            F.count(F.when(side == 1, F.lit(1))).alias("_buy_rows"),
            F.count(F.when(side == 2, F.lit(1))).alias("_sell_rows"),
        )
    )
    status = bias_status(F.col("_buy_rows"), F.col("_sell_rows"))
    return agg.select(
        "customer_id", "security_id", "trader_id", "month_start", "buy_volume", "sell_volume",
        status.alias("status"),
        bias_ratio(status, F.col("buy_volume"), F.col("sell_volume")).alias("bias"),
    )


def entity_ytd_positions(trades: DataFrame, as_of: str) -> DataFrame:
    """Year-to-date trades and volume of every entity in each security at ``as_of``.

    The date bounds are literals, so the filter reaches the scan.
    """
    d = F.lit(as_of).cast("date")
    qty, side = F.col("last_qty"), F.col("side")
    return (
        trades.where(F.col("security_id").isNotNull() & F.col("trade_date").between(F.trunc(d, "year"), d))
        .groupBy("entity_id", "security_id")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.try_sum(qty).alias("volume"),
            F.try_sum(F.when(side == 1, qty)).alias("buy_volume"),
            F.try_sum(F.when(side == 2, qty)).alias("sell_volume"),
        )
    )


def top_customers_by_security_month(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by volume for each security and month."""
    vol = (
        trades.where(_nn("security_id", "customer_id", "trade_date"))
        .groupBy("security_id", month_start(F.col("trade_date")).alias("month_start"), "customer_id")
        .agg(F.try_sum("last_qty").alias("volume"))
    )
    w = Window.partitionBy("security_id", "month_start").orderBy(F.col("volume").desc_nulls_last(), F.col("customer_id"))
    return (
        vol.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("security_id", "month_start", F.col("rank").cast("int"), "customer_id", "volume")
    )


def exact_median(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, with the count of values.

    Values are first counted per (group, value); a running count over the
    distinct values of each group locates the middle one or two.  Memory per
    group is bounded by its number of distinct values, not its row count.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    ranked = counts.select(
        *group, value, "_n",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("_cum") - F.col("_n") < k) & (k <= F.col("_cum"))

    return ranked.groupBy(*group).agg(
        F.first("_total").alias("_count"),
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
    ).select(*group, F.col("_count"), ((F.col("_lo") + F.col("_hi")) / 2).alias("_median"))


def security_median_price_week(trades: DataFrame) -> DataFrame:
    """Median traded price per security and week (each row one value)."""
    rows = trades.where(_nn("security_id", "trade_date", "last_px")).select(
        "security_id", week_start(F.col("trade_date")).alias("week_start"), "last_px"
    )
    med = exact_median(rows, ["security_id", "week_start"], "last_px")
    return med.select("security_id", "week_start", F.col("_count").alias("prices"), F.col("_median").alias("median_px"))


def security_price_quantiles_approx(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile price per security and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and
    returns values that occur in the group; its rank error is at most
    prices / accuracy, well inside 1% at the default accuracy.
    """
    return (
        trades.where(_nn("security_id", "trade_date", "last_px"))
        .groupBy("security_id", month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.percentile_approx("last_px", [0.05, 0.5, 0.95], accuracy).alias("_q"),
        )
        .select("security_id", "month_start", "prices", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def security_distinct_customers_approx(trades: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """Estimated distinct customers per security and month, from HyperLogLog
    sketches of up to 2^lg_buckets buckets (standard error 1.6% at 12), which
    stay small for small groups."""
    return (
        trades.where(_nn("security_id", "trade_date", "customer_id"))
        .groupBy("security_id", month_start(F.col("trade_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("trades"), F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_buckets)).alias("_est"))
        .select(
            "security_id", "month_start", "trades",
            F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("trades")).cast("bigint").alias("customers"),
        )
    )


def entity_monthly_volume_rollup(trades: DataFrame) -> DataFrame:
    """Volume with subtotals: entity/month/security, entity/month, entity, total."""
    agg = (
        trades.where(F.col("trade_date").isNotNull())
        .withColumn("month_start", month_start(F.col("trade_date")))
        .rollup("entity_id", "month_start", "security_id")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.try_sum("last_qty").alias("volume"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "entity_security_month")
        .when(F.col("_gid") == 1, "entity_month")
        .when(F.col("_gid") == 3, "entity")
        .otherwise("total")
    )
    return agg.select(level.alias("level"), "entity_id", "security_id", "month_start", "trades", "volume")


def security_activity_summary(trades: DataFrame, successful: DataFrame) -> DataFrame:
    """One profile row per traded security."""
    base = (
        trades.where(F.col("security_id").isNotNull())
        .groupBy("security_id")
        .agg(
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
            F.count(F.lit(1)).alias("trades"),
            F.try_sum("last_qty").alias("volume"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )
    ok = successful.where(F.col("security_id").isNotNull()).groupBy("security_id").agg(F.count(F.lit(1)).alias("successful_trades"))
    return base.join(ok, "security_id", "left").select(
        "security_id", "first_trade_date", "last_trade_date", "trades", "volume", "customers",
        F.coalesce(F.col("successful_trades"), F.lit(0)).cast("bigint").alias("successful_trades"),
        (F.lit(100.0) * F.coalesce(F.col("successful_trades"), F.lit(0)) / F.col("trades")).alias("success_pct"),
    )


def customer_activity_profile(trades: DataFrame, successful: DataFrame) -> DataFrame:
    """One profile row per customer."""
    base = (
        trades.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.try_sum("last_qty").alias("volume"),
            F.countDistinct("security_id").alias("securities"),
            F.countDistinct("trader_id").alias("traders"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )
    ok = successful.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_ok"))
    return base.join(ok, "customer_id", "left").select(
        "customer_id", "trades", "volume", "securities", "traders", "first_trade_date", "last_trade_date",
        (F.lit(100.0) * F.coalesce(F.col("_ok"), F.lit(0)) / F.col("trades")).alias("success_pct"),
    )


def trader_activity_report(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per trader: listed name, trades, volume, distinct customers and securities."""
    names = (
        counterparties.where(F.col("trader_name").isNotNull())
        .groupBy("trader_id")
        .agg(F.min(F.trim(F.col("trader_name"))).alias("trader_name"))
    )
    act = trades.groupBy("trader_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.try_sum("last_qty").alias("volume"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("security_id").alias("securities"),
    )
    return act.join(names, "trader_id", "left").select("trader_id", "trader_name", "trades", "volume", "customers", "securities")


def entity_trader_roster(counterparties: DataFrame, trades: DataFrame) -> DataFrame:
    """Per listed legal entity: most frequent name, traders, trade reports."""
    named = counterparties.where(F.col("legal_entity_name").isNotNull()).groupBy(
        "legal_entity_id", F.trim(F.col("legal_entity_name")).alias("name")
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("legal_entity_id").orderBy(F.col("n").desc(), F.col("name"))
    best = named.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("legal_entity_id", F.col("name").alias("legal_entity_name"))
    traders = counterparties.groupBy("legal_entity_id").agg(F.countDistinct("trader_id").alias("traders"))
    rows = trades.groupBy(F.col("entity_id").alias("legal_entity_id")).agg(F.count(F.lit(1)).alias("trade_rows"))
    return (
        traders.join(best, "legal_entity_id", "left")
        .join(rows, "legal_entity_id", "left")
        .select("legal_entity_id", "legal_entity_name", "traders", F.coalesce(F.col("trade_rows"), F.lit(0)).cast("bigint").alias("trade_rows"))
    )


def late_trade_bookings(trades: DataFrame) -> DataFrame:
    """Per trade date: trades, trades booked on a later day, longest delay."""
    tt = F.col("transact_time")
    # The date part is read as a calendar date and the time part checked by
    # pattern, so the session time zone (and its daylight-saving gaps) plays
    # no part.
    shaped = tt.rlike(r"^[0-9]{8}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    booked = F.when(shaped, F.try_to_date(F.substring(tt, 1, 8), "yyyyMMdd"))
    rows = trades.select("trade_date", booked.alias("_booked")).where(_nn("trade_date", "_booked"))
    delay = F.datediff(F.col("_booked"), F.col("trade_date"))
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(delay > 0, F.lit(1))).alias("late_trades"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
