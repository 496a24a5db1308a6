"""As-of dates, arrival hours and booking dates are UTC whatever the session
time zone."""

from __future__ import annotations

from quotewise import jobs
from quotewise.plans.synthetic import synthetic_trades
from tests.conftest import as_multiset, data_dir


def _rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def _generated(spark):
    traders = spark.createDataFrame([(1, 2), (3, 4)], "trader_id bigint, entity_id bigint")
    prices = spark.createDataFrame([("X", 10.0)], "isin string, price double")
    trades = synthetic_trades(traders, prices, seed=1, end_time="2025-01-01T00:00:00")
    return _rows(trades.selectExpr("trade_report_id", "trade_date", "unix_seconds(transact_time)"))


def test_results_do_not_depend_on_session_time_zone(spark):
    tables = data_dir("sf0.001")
    utc = {
        "parse": _rows(jobs.rfq_parse_job(spark, tables).select("line_id", "as_of")),
        "hourly": _rows(jobs.rfq_stream_hourly_security_counts_job(spark, tables).selectExpr("cast(unix_seconds(window_start) as bigint)", "security_id", "requests")),
        "late": _rows(jobs.late_trade_bookings_job(spark, tables)),
        "generated": _generated(spark),
    }
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = {
            "parse": _rows(jobs.rfq_parse_job(spark, tables).select("line_id", "as_of")),
            "hourly": _rows(jobs.rfq_stream_hourly_security_counts_job(spark, tables).selectExpr("cast(unix_seconds(window_start) as bigint)", "security_id", "requests")),
            "late": _rows(jobs.late_trade_bookings_job(spark, tables)),
            "generated": _generated(spark),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
