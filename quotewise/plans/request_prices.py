"""What a request's security traded at: the last trade, and the range of prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.functions.periods import TRAILING_WEEK, TRAILING_YEAR, YEAR_TO_DATE
from quotewise.operators.asof import last_event
from quotewise.operators.metrics import SECURITY, attach
from quotewise.operators.range_statistics import RangeStatistic, highest, lowest, median, range_statistics

PRICE_STATISTICS = [
    RangeStatistic(f"{name}_{suffix}", statistic, period)
    for suffix, period in (("week", TRAILING_WEEK), ("ytd", YEAR_TO_DATE), ("year", TRAILING_YEAR))
    for name, statistic in (("median", median), ("low", lowest), ("high", highest))
]


def booking_time(transact_time: Column) -> Column:
    """A booking time text, read in UTC whatever the session's time zone; null where
    it does not have the form 20240131-23:59:59."""
    whole = F.when(transact_time.rlike(r"^\d{8}-\d\d:\d\d:\d\d$"), F.concat(transact_time, F.lit("+00:00")))
    return F.try_to_timestamp(whole, F.lit("yyyyMMdd-HH:mm:ssXXX"))


def _priced(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("last_px").isNotNull() & ~F.isnan("last_px"))


def last_trades(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """The last trade in the security before each request arrived, however old.
    Resends are left out, since they would make an old trade look new."""
    first_reports = _priced(trades).where("previously_reported IS DISTINCT FROM 'Y'")
    events = first_reports.select("security_id", booking_time(F.col("transact_time")).alias("traded_at"), "trade_report_id", "last_px")
    asked = requests.select("line_id", "security_id", "received_at")
    found = last_event(asked, events, SECURITY, "received_at", "traded_at", ["trade_report_id", "last_px"])
    return found.select("line_id", "trade_report_id", "last_px", "traded_at")


def price_context(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Median, lowest and highest traded price of each request's security over the
    trailing week, the year to date and the trailing year."""
    table = range_statistics(_priced(trades), requests, SECURITY, "last_px", PRICE_STATISTICS)
    names = [output.name for output in PRICE_STATISTICS]
    return attach(requests, table, [*SECURITY, "as_of"], {name: F.col(name) for name in names}).select("line_id", *names)
