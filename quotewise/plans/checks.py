"""Data-quality checks on trades, requests and the static lists.

Each check returns the failing keys with a reason; passing rows give
nothing.  Lookups against the static lists are equi-joins (anti or left
joins on the listed keys); the lists do not grow with trade volume, and
Spark's adaptive execution broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.sources.tables import TRADE_COLUMNS

# Fields the trade loader declares as required.
REQUIRED_TRADE_FIELDS = [
    "trader_id", "entity_id", "security_id", "last_qty", "last_px",
    "trade_date", "currency", "customer_id", "side",
]

MISSING_FIELD, BAD_SIDE = "missing_field", "bad_side"
UNKNOWN_TRADER, ENTITY_MISMATCH = "unknown_trader", "entity_mismatch"
PRICE_BAND = 0.501  # generator band of 0.5 plus truncation to 3 decimals


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def failing_trade_rows(trades: DataFrame) -> DataFrame:
    """Every trade row that breaks the declared schema, once per reason."""
    missing = F.when(_any_null(REQUIRED_TRADE_FIELDS), F.lit(MISSING_FIELD))
    bad_side = F.when(F.col("side").isNotNull() & ~F.col("side").isin(1, 2), F.lit(BAD_SIDE))
    return trades.select("*", F.explode(F.array(missing, bad_side)).alias("reason")).where(F.col("reason").isNotNull())


def trade_report_validate(failing: DataFrame) -> DataFrame:
    """Failing rows counted per trade_report_id and reason."""
    return failing.groupBy("trade_report_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def successful_subset_check(successful: DataFrame, trades: DataFrame) -> DataFrame:
    """Successful report ids that never occur in the full trade reports."""
    known = trades.select("trade_report_id").distinct()
    return (
        successful.join(known, "trade_report_id", "left_anti")
        .groupBy("trade_report_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def counterparty_reason(rows: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Adds ``reason``: unknown_trader, entity_mismatch or null (passes)."""
    listed = counterparties.select(
        F.col("trader_id").alias("_cp_trader"), F.col("legal_entity_id").alias("_cp_entity")
    ).distinct()
    traders = listed.select(F.col("_cp_trader").alias("_known_trader")).distinct()
    pairs = listed.select(F.col("_cp_trader").alias("_pair_trader"), F.col("_cp_entity").alias("_pair_entity"), F.lit(True).alias("_pair_ok"))
    j = rows.join(traders, rows["trader_id"] == traders["_known_trader"], "left").join(
        pairs, (rows["trader_id"] == pairs["_pair_trader"]) & (rows["entity_id"] == pairs["_pair_entity"]), "left"
    )
    reason = F.when(F.col("_known_trader").isNull(), F.lit(UNKNOWN_TRADER)).when(F.col("_pair_ok").isNull(), F.lit(ENTITY_MISMATCH))
    return j.select(*[rows[c] for c in rows.columns], reason.alias("reason"))


def trade_counterparty_check(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Trade rows with an unlisted trader or an entity the trader is not listed under."""
    checked = counterparty_reason(trades.select("trade_report_id", "trader_id", "entity_id"), counterparties)
    return checked.where(F.col("reason").isNotNull()).groupBy("trade_report_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def rfq_counterparty_check(requests: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Accepted requests with an unlisted trader or mismatching entity."""
    checked = counterparty_reason(requests.select("line_id", "trader_id", "entity_id"), counterparties)
    return checked.where(F.col("reason").isNotNull())


def trade_instrument_check(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Security codes in trade reports that match no kept instrument exactly."""
    isins = instruments.select(F.col("isin").alias("security_id")).where(F.col("security_id").isNotNull()).distinct()
    per_code = (
        trades.where(F.col("security_id").isNotNull())
        .groupBy("security_id")
        .agg(F.count(F.lit(1)).alias("trades"), F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date"))
    )
    return per_code.join(isins, "security_id", "left_anti")


def rfq_unknown_instruments(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Accepted requests naming no instrument or one missing from the list."""
    isins = instruments.select(F.col("isin").alias("_isin")).where(F.col("_isin").isNotNull()).distinct()
    j = requests.select("line_id", "security_id").join(isins, F.col("security_id") == F.col("_isin"), "left")
    reason = F.when(F.col("security_id").isNull(), F.lit("missing")).when(F.col("_isin").isNull(), F.lit("unknown"))
    return j.select("line_id", "security_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def trade_price_band_check(trades: DataFrame, instruments: DataFrame, band: float = PRICE_BAND) -> DataFrame:
    """Trades priced further than ``band`` from every listed reference price.

    The listed prices of an ISIN are gathered into a small array (an ISIN
    is listed a handful of times at most), so each trade row is checked
    with array functions and no per-row regrouping.
    """
    prices = (
        instruments.where(F.col("price").isNotNull())
        .groupBy(F.col("isin").alias("security_id"))
        .agg(F.array_sort(F.collect_set("price")).alias("_prices"))
    )
    j = trades.where(F.col("last_px").isNotNull()).join(prices, "security_id", "inner")
    px = F.col("last_px")
    dev = F.array_min(F.transform("_prices", lambda p: F.abs(px - p)))
    checked = j.select(
        "trade_report_id", "transact_time", "security_id", "last_px", "_prices", dev.alias("deviation")
    )
    nearest = F.array_min(F.filter("_prices", lambda p: F.abs(px - p) == F.col("deviation")))
    return checked.where(F.col("deviation") > band).select(
        "trade_report_id", "transact_time", "security_id", "last_px", nearest.alias("ref_price"), "deviation"
    )


def trade_repeat_report(trades: DataFrame) -> DataFrame:
    """Report ids that occur more than once: copies, resends, distinct versions.

    Whole rows are counted first (nulls compare equal in grouping), then
    rolled up per id, so no id's rows are gathered in one place.
    """
    cols = [c for c in TRADE_COLUMNS if c in trades.columns]
    versions = trades.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("trade_report_id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.sum(F.when(F.col("previously_reported") == "Y", F.col("_n")).otherwise(0)).cast("bigint").alias("resends"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def counterparty_conflicts(counterparties: DataFrame) -> DataFrame:
    """Traders listed more than once: listings, distinct entities and names."""
    return (
        counterparties.groupBy("trader_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("legal_entity_id").alias("entities"),
            F.countDistinct(F.trim(F.col("trader_name"))).alias("names"),
        )
        .where(F.col("listings") >= 2)
    )


def instrument_duplicate_listings(instruments: DataFrame) -> DataFrame:
    """ISINs kept more than once, with how their prices disagree."""
    return (
        instruments.groupBy("isin")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("price").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("listings") >= 2)
    )
