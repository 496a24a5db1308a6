"""The request statistics.

Each statistic is computed for the distinct (match keys, as_of) of the
requests, never per request, and joined back to the requests with a left
join, so duplicate and unmatched requests keep their row and the number of
Spark jobs does not grow with the number of requests.

Metric groups (match keys, table, periods):

  entity/security     all trades  today, trailing week, trailing year (counts);
                                  year to date (volume)
  customer/security   all trades  previous year, month, week (volume)
  customer/trader     all trades  previous year, month, week (volume)
  security            all trades  previous week (volume-weighted price)
                      successful  trailing week (liquidity count)
  customer/trader/security  successful  previous month, week (buy/sell bias)
  customer (+trader)  both        all history (success share)
  none                both        all history (overall success share)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.functions.periods import (
    PREVIOUS_MONTH,
    PREVIOUS_WEEK,
    PREVIOUS_YEAR,
    TODAY,
    TRAILING_WEEK,
    TRAILING_YEAR,
    YEAR_TO_DATE,
    since_period,
    week_start,
)
from quotewise.operators.range_sums import RangeSum, range_sums
from quotewise.operators.rollup import daily_rollup
from quotewise.session import materialize

ENTITY_SECURITY = ["entity_id", "security_id"]
CUSTOMER_SECURITY = ["customer_id", "security_id"]
CUSTOMER_TRADER = ["customer_id", "trader_id"]
SECURITY = ["security_id"]
CUSTOMER_TRADER_SECURITY = ["customer_id", "trader_id", "security_id"]

DEFAULT_LIQUIDITY_THRESHOLD = 3

NO_TRADES, BUY_ONLY, SELL_ONLY, TWO_SIDED = "no_trades", "buy_only", "sell_only", "two_sided"


@dataclass
class TradeHistory:
    """Both trade tables with their daily rollups, built once per job.

    The rollups are plain DataFrames; every metric that reads them shares
    the same plan fragment.  With ``materialize`` the rollups are written
    once to the checkpoint folder and every metric reads that copy.
    """

    trades: DataFrame
    successful: DataFrame
    materialize: bool = False
    rollup: DataFrame = field(init=False)
    ok_rollup: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        self.rollup = daily_rollup(self.trades)
        self.ok_rollup = daily_rollup(self.successful)
        self._use_materialized()

    @classmethod
    def from_rollups(cls, trades: DataFrame, successful: DataFrame, rollup: DataFrame, ok_rollup: DataFrame) -> TradeHistory:
        """History over rollup tables kept up to date elsewhere (see
        ``plans.rollup_table``); the raw tables are read only for the
        all-history success shares."""
        history = cls.__new__(cls)
        history.trades, history.successful, history.materialize = trades, successful, False
        history.rollup, history.ok_rollup = rollup, ok_rollup
        return history

    def _use_materialized(self) -> None:
        if self.materialize:
            # Every metric group reads a different set of rollup columns, so
            # without a written copy each would rescan and re-aggregate.
            self.rollup = materialize(self.rollup)
            self.ok_rollup = materialize(self.ok_rollup)


def attach(requests: DataFrame, table: DataFrame, keys: Sequence[str], defaults: dict[str, Column]) -> DataFrame:
    """Left-join per-key metrics onto the requests and fill defaults.

    Joining by column names makes null keys match nothing, so a request
    with a null key gets the defaults.
    """
    joined = requests.join(table, on=list(keys), how="left")
    return joined.select(
        *[F.col(c) for c in requests.columns],
        *[F.coalesce(F.col(name), default).alias(name) for name, default in defaults.items()],
    )


def _zero() -> Column:
    return F.lit(0).cast("bigint")


# ---------------------------------------------------------------- entity/security


def entity_trade_counts_table(points: DataFrame, history: TradeHistory) -> DataFrame:
    outs = [
        RangeSum("entity_trades_today", "trades", TODAY),
        RangeSum("entity_trades_week", "trades", TRAILING_WEEK),
        RangeSum("entity_trades_year", "trades", TRAILING_YEAR),
    ]
    return range_sums(history.rollup, points, ENTITY_SECURITY, outs)


def entity_volume_ytd_table(points: DataFrame, history: TradeHistory, since: str | None = None) -> DataFrame:
    period = YEAR_TO_DATE if since is None else since_period(since)
    return range_sums(history.rollup, points, ENTITY_SECURITY, [RangeSum("entity_volume_ytd", "volume", period)])


def entity_security_table(points: DataFrame, history: TradeHistory, since: str | None = None) -> DataFrame:
    """Counts and year-to-date volume in one pass over the rollup."""
    ytd = YEAR_TO_DATE if since is None else since_period(since)
    outs = [
        RangeSum("entity_trades_today", "trades", TODAY),
        RangeSum("entity_trades_week", "trades", TRAILING_WEEK),
        RangeSum("entity_trades_year", "trades", TRAILING_YEAR),
        RangeSum("entity_volume_ytd", "volume", ytd),
    ]
    return range_sums(history.rollup, points, ENTITY_SECURITY, outs)


ENTITY_COUNT_COLUMNS = ["entity_trades_today", "entity_trades_week", "entity_trades_year"]


def with_entity_trade_counts(requests: DataFrame, history: TradeHistory) -> DataFrame:
    table = entity_trade_counts_table(requests, history)
    return attach(requests, table, ENTITY_SECURITY + ["as_of"], {c: _zero() for c in ENTITY_COUNT_COLUMNS})


def with_entity_volume_ytd(requests: DataFrame, history: TradeHistory, since: str | None = None) -> DataFrame:
    table = entity_volume_ytd_table(requests, history, since)
    return attach(requests, table, ENTITY_SECURITY + ["as_of"], {"entity_volume_ytd": _zero()})


# ---------------------------------------------------------------- customer volumes

SECURITY_VOLUME_COLUMNS = ["security_volume_year", "security_volume_month", "security_volume_week"]
OVERALL_VOLUME_COLUMNS = ["overall_volume_year", "overall_volume_month", "overall_volume_week"]


def _calendar_volumes(prefix: str) -> list[RangeSum]:
    return [
        RangeSum(f"{prefix}_year", "volume", PREVIOUS_YEAR),
        RangeSum(f"{prefix}_month", "volume", PREVIOUS_MONTH),
        RangeSum(f"{prefix}_week", "volume", PREVIOUS_WEEK),
    ]


def with_customer_security_volume(requests: DataFrame, history: TradeHistory) -> DataFrame:
    table = range_sums(history.rollup, requests, CUSTOMER_SECURITY, _calendar_volumes("security_volume"))
    return attach(requests, table, CUSTOMER_SECURITY + ["as_of"], {c: _zero() for c in SECURITY_VOLUME_COLUMNS})


def with_customer_trader_volume(requests: DataFrame, history: TradeHistory) -> DataFrame:
    table = range_sums(history.rollup, requests, CUSTOMER_TRADER, _calendar_volumes("overall_volume"))
    return attach(requests, table, CUSTOMER_TRADER + ["as_of"], {c: _zero() for c in OVERALL_VOLUME_COLUMNS})


# ---------------------------------------------------------------- security: VWAP, liquidity


def _weekly_prices(history: TradeHistory) -> DataFrame:
    """Priced volume and notional of each security and week, of all trades."""
    return history.rollup.groupBy(F.col("security_id").alias("_security"), week_start(F.col("trade_date")).alias("_week")).agg(
        F.try_sum("priced_qty").alias("_qty"), F.sum("notional").alias("_notional")
    )


def vwap_column(notional: Column, qty: Column) -> Column:
    """Volume-weighted price; 0.0 when there is no volume."""
    return F.when(qty != 0, notional.cast("double") / qty.cast("double")).otherwise(F.lit(0.0))


def security_table(points: DataFrame, history: TradeHistory, threshold: int, vwap: bool = True, liquidity: bool = True) -> DataFrame:
    """VWAP and liquidity of each distinct security and as-of date.

    The previous week is a calendar week, so VWAP is a plain weekly sum joined
    by week.  Only the trade table that is asked for is read.
    """
    cols = [F.col(c) for c in SECURITY + ["as_of"]]
    if liquidity:
        successes = history.ok_rollup.select("security_id", "trade_date", F.col("trades").alias("ok_trades"))
        t = range_sums(successes, points, SECURITY, [RangeSum("liquidity_trades", "ok_trades", TRAILING_WEEK)])
    else:
        t = points.select(*cols).distinct()
    if vwap:
        last_week = F.date_sub(week_start(F.col("as_of")), 7)
        t = t.join(_weekly_prices(history), (F.col("security_id") == F.col("_security")) & (last_week == F.col("_week")), "left")
        cols.append(vwap_column(F.col("_notional"), F.col("_qty")).alias("vwap_week"))
    if liquidity:
        cols += [F.col("liquidity_trades"), (F.col("liquidity_trades") >= F.lit(threshold)).alias("is_liquid")]
    return t.select(*cols)


def with_security_vwap(requests: DataFrame, history: TradeHistory) -> DataFrame:
    table = security_table(requests, history, DEFAULT_LIQUIDITY_THRESHOLD, vwap=True, liquidity=False)
    return attach(requests, table, SECURITY + ["as_of"], {"vwap_week": F.lit(0.0)})


def with_security_liquidity(requests: DataFrame, history: TradeHistory, threshold: int = DEFAULT_LIQUIDITY_THRESHOLD) -> DataFrame:
    table = security_table(requests, history, threshold, vwap=False, liquidity=True)
    return attach(requests, table, SECURITY + ["as_of"], {"liquidity_trades": _zero(), "is_liquid": F.lit(False)})


# ---------------------------------------------------------------- bias


def bias_status(buy_rows: Column, sell_rows: Column) -> Column:
    return (
        F.when((buy_rows > 0) & (sell_rows > 0), F.lit(TWO_SIDED))
        .when(buy_rows > 0, F.lit(BUY_ONLY))
        .when(sell_rows > 0, F.lit(SELL_ONLY))
        .otherwise(F.lit(NO_TRADES))
    )


def bias_ratio(status: Column, buys: Column, sells: Column) -> Column:
    """buys / sells when two-sided (null if sells sum to 0); 0.0 when only
    sells; null otherwise."""
    return (
        F.when(status == SELL_ONLY, F.lit(0.0))
        .when((status == TWO_SIDED) & (sells != 0), buys.cast("double") / sells.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


BIAS_COLUMNS = ["bias_month", "bias_month_status", "bias_week", "bias_week_status"]


def bias_table(points: DataFrame, history: TradeHistory) -> DataFrame:
    outs = []
    for tag, period in (("month", PREVIOUS_MONTH), ("week", PREVIOUS_WEEK)):
        outs += [
            RangeSum(f"_b_{tag}_buy_rows", "buy_rows", period),
            RangeSum(f"_b_{tag}_sell_rows", "sell_rows", period),
            RangeSum(f"_b_{tag}_buys", "buy_volume", period),
            RangeSum(f"_b_{tag}_sells", "sell_volume", period),
        ]
    t = range_sums(history.ok_rollup, points, CUSTOMER_TRADER_SECURITY, outs)
    cols = [F.col(c) for c in CUSTOMER_TRADER_SECURITY + ["as_of"]]
    for tag in ("month", "week"):
        status = bias_status(F.col(f"_b_{tag}_buy_rows"), F.col(f"_b_{tag}_sell_rows"))
        cols += [
            bias_ratio(status, F.col(f"_b_{tag}_buys"), F.col(f"_b_{tag}_sells")).alias(f"bias_{tag}"),
            status.alias(f"bias_{tag}_status"),
        ]
    return t.select(*cols)


def with_trade_side_bias(requests: DataFrame, history: TradeHistory) -> DataFrame:
    defaults = {
        "bias_month": F.col("bias_month"),
        "bias_month_status": F.lit(NO_TRADES),
        "bias_week": F.col("bias_week"),
        "bias_week_status": F.lit(NO_TRADES),
    }
    return attach(requests, bias_table(requests, history), CUSTOMER_TRADER_SECURITY + ["as_of"], defaults)


# ---------------------------------------------------------------- success shares


def success_rate_table(history: TradeHistory) -> DataFrame:
    """One row: 100 * successful rows / all rows, null when there are no trades."""
    n_all = history.trades.agg(F.count(F.lit(1)).alias("_n_all"))
    n_ok = history.successful.agg(F.count(F.lit(1)).alias("_n_ok"))
    return n_all.crossJoin(n_ok).select(
        F.when(F.col("_n_all") > 0, F.lit(100.0) * F.col("_n_ok") / F.col("_n_all")).alias("success_pct")
    )


def with_success_rate(requests: DataFrame, history: TradeHistory) -> DataFrame:
    # The table has exactly one row, so broadcasting it is bounded.
    return requests.crossJoin(F.broadcast(success_rate_table(history)))


def customer_success_tables(history: TradeHistory) -> tuple[DataFrame, DataFrame]:
    """Successful rows per (customer, trader) and all rows per customer."""
    ok = (
        history.successful.where(F.col("customer_id").isNotNull() & F.col("trader_id").isNotNull())
        .groupBy(*CUSTOMER_TRADER)
        .agg(F.count(F.lit(1)).alias("_cs_ok"))
    )
    total = (
        history.trades.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_cs_all"))
    )
    return ok, total


def customer_success_column(ok: Column, total: Column) -> Column:
    return F.when(total > 0, F.lit(100.0) * F.coalesce(ok, F.lit(0)) / total)


def with_customer_success_rate(requests: DataFrame, history: TradeHistory) -> DataFrame:
    ok, total = customer_success_tables(history)
    pairs = (
        requests.where(F.col("customer_id").isNotNull() & F.col("trader_id").isNotNull())
        .select(*CUSTOMER_TRADER)
        .distinct()
        .join(total, "customer_id", "left")
        .join(ok, CUSTOMER_TRADER, "left")
        .select(*CUSTOMER_TRADER, customer_success_column(F.col("_cs_ok"), F.col("_cs_all")).alias("customer_success_pct"))
    )
    return attach(requests, pairs, CUSTOMER_TRADER, {"customer_success_pct": F.col("customer_success_pct")})
