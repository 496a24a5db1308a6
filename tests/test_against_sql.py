"""Each job against an independent SQL statement of what it returns,
on the sf0.01 tables and on the small tables with nulls and repeats."""

from __future__ import annotations

import pytest

from quotewise import jobs
from quotewise.plans import checks_sql as C
from quotewise.plans import enrich_sql as E
from quotewise.plans import history_sql as H
from quotewise.plans import request_prices_sql as X
from quotewise.plans import request_reports_sql as Q
from quotewise.plans import trade_reports_sql as R
from quotewise.sources import requests_sql as P
from quotewise.sources import trade_lines_sql as L
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "rfq_parse": (jobs.rfq_parse_job, P.ACCEPTED_REQUESTS_SQL),
    "rfq_rejects": (jobs.rfq_rejects_job, P.REJECTED_REQUEST_LINES_SQL),
    "rfq_side_flags": (jobs.rfq_side_flags_job, Q.REQUEST_SIDE_FLAGS_SQL),
    "rfq_enrich": (jobs.rfq_enrich_job, E.ENRICHED_REQUESTS_SQL),
    "period_filter": (jobs.period_filter_job, Q.PERIOD_FILTER_SQL),
    "entity_trade_counts": (
        jobs.entity_trade_counts_job,
        Q.enriched_columns_sql("entity_trades_today", "entity_trades_week", "entity_trades_year"),
    ),
    "entity_volume_ytd": (jobs.entity_volume_ytd_job, Q.enriched_columns_sql("entity_volume_ytd")),
    "customer_security_volume": (
        jobs.customer_security_volume_job,
        Q.enriched_columns_sql("security_volume_year", "security_volume_month", "security_volume_week"),
    ),
    "customer_trader_volume": (
        jobs.customer_trader_volume_job,
        Q.enriched_columns_sql("overall_volume_year", "overall_volume_month", "overall_volume_week"),
    ),
    "security_vwap": (jobs.security_vwap_job, Q.enriched_columns_sql("vwap_week")),
    "trade_side_bias": (
        jobs.trade_side_bias_job,
        Q.enriched_columns_sql("bias_month", "bias_month_status", "bias_week", "bias_week_status"),
    ),
    "success_rate": (jobs.success_rate_job, Q.enriched_columns_sql("success_pct")),
    "customer_success_rate": (jobs.customer_success_rate_job, Q.enriched_columns_sql("customer_success_pct")),
    "security_liquidity": (jobs.security_liquidity_job, Q.enriched_columns_sql("liquidity_trades", "is_liquid")),
    "trade_daily_rollup": (jobs.trade_daily_rollup_job, R.TRADE_DAILY_ROLLUP_SQL),
    "security_daily_stats": (jobs.security_daily_stats_job, R.SECURITY_DAILY_STATS_SQL),
    "security_weekly_vwap": (jobs.security_weekly_vwap_job, R.SECURITY_WEEKLY_VWAP_SQL),
    "security_liquidity_calendar": (jobs.security_liquidity_calendar_job, R.SECURITY_LIQUIDITY_CALENDAR_SQL),
    "customer_monthly_bias": (jobs.customer_monthly_bias_job, R.CUSTOMER_MONTHLY_BIAS_SQL),
    "entity_ytd_positions": (jobs.entity_ytd_positions_job, R.ENTITY_YTD_POSITIONS_LATEST_SQL),
    "top_customers_by_security_month": (jobs.top_customers_by_security_month_job, R.TOP_CUSTOMERS_BY_SECURITY_MONTH_SQL),
    "security_median_price_week": (jobs.security_median_price_week_job, R.SECURITY_MEDIAN_PRICE_WEEK_SQL),
    "entity_monthly_volume_rollup": (jobs.entity_monthly_volume_rollup_job, R.ENTITY_MONTHLY_VOLUME_ROLLUP_SQL),
    "security_activity_summary": (jobs.security_activity_summary_job, R.SECURITY_ACTIVITY_SUMMARY_SQL),
    "customer_activity_profile": (jobs.customer_activity_profile_job, R.CUSTOMER_ACTIVITY_PROFILE_SQL),
    "trader_activity_report": (jobs.trader_activity_report_job, R.TRADER_ACTIVITY_REPORT_SQL),
    "entity_trader_roster": (jobs.entity_trader_roster_job, R.ENTITY_TRADER_ROSTER_SQL),
    "late_trade_bookings": (jobs.late_trade_bookings_job, R.LATE_TRADE_BOOKINGS_SQL),
    "counterparty_trading_components": (jobs.counterparty_trading_components_job, R.TRADING_COMPONENTS_SQL),
    "trade_report_validate": (jobs.trade_report_validate_job, C.TRADE_REPORT_VALIDATE_SQL),
    "successful_subset_check": (jobs.successful_subset_check_job, C.SUCCESSFUL_SUBSET_CHECK_SQL),
    "trade_counterparty_check": (jobs.trade_counterparty_check_job, C.TRADE_COUNTERPARTY_CHECK_SQL),
    "trade_instrument_check": (jobs.trade_instrument_check_job, C.TRADE_INSTRUMENT_CHECK_SQL),
    "trade_price_band_check": (jobs.trade_price_band_check_job, C.TRADE_PRICE_BAND_CHECK_SQL),
    "trade_repeat_report": (jobs.trade_repeat_report_job, C.TRADE_REPEAT_REPORT_SQL),
    "counterparty_conflicts": (jobs.counterparty_conflicts_job, C.COUNTERPARTY_CONFLICTS_SQL),
    "instrument_duplicate_listings": (jobs.instrument_duplicate_listings_job, C.INSTRUMENT_DUPLICATE_LISTINGS_SQL),
    "rfq_counterparty_check": (jobs.rfq_counterparty_check_job, C.RFQ_COUNTERPARTY_CHECK_SQL),
    "rfq_unknown_instruments": (jobs.rfq_unknown_instruments_job, C.RFQ_UNKNOWN_INSTRUMENTS_SQL),
    "counterparty_csv_scan": (jobs.counterparty_csv_scan_job, C.COUNTERPARTY_PAIRS_SQL),
    "instrument_csv_scan": (jobs.instrument_csv_scan_job, C.KEPT_INSTRUMENTS_SQL),
    "rfq_daily_summary": (jobs.rfq_daily_summary_job, Q.RFQ_DAILY_SUMMARY_SQL),
    "rfq_reject_reasons": (jobs.rfq_reject_reasons_job, Q.RFQ_REJECT_REASONS_SQL),
    "rfq_weekly_entity_flow": (jobs.rfq_weekly_entity_flow_job, Q.RFQ_WEEKLY_ENTITY_FLOW_SQL),
    "rfq_top_securities_month": (jobs.rfq_top_securities_month_job, Q.RFQ_TOP_SECURITIES_MONTH_SQL),
    "rfq_illiquid_share": (jobs.rfq_illiquid_share_job, Q.RFQ_ILLIQUID_SHARE_SQL),
    "rfq_price_vs_vwap": (jobs.rfq_price_vs_vwap_job, Q.RFQ_PRICE_VS_VWAP_SQL),
    "rfq_last_trade": (jobs.rfq_last_trade_job, X.LAST_TRADE_SQL),
    "rfq_price_context": (jobs.rfq_price_context_job, X.PRICE_CONTEXT_SQL),
    "trade_report_dedup": (jobs.trade_report_dedup_job, C.TRADE_REPORT_VERSIONS_SQL),
    "trades_json_scan": (jobs.trades_json_scan_job, L.TRADES_JSON_SCAN_SQL),
    "trade_feed_file_audit": (jobs.trade_feed_file_audit_job, L.TRADE_FEED_FILE_AUDIT_SQL),
    "trade_feed_stream_load": (jobs.trade_feed_stream_load_job, L.TRADES_JSON_SCAN_SQL),
    "rfq_enrich_backfill": (jobs.rfq_enrich_backfill_job, E.ENRICHED_REQUESTS_SQL),
    "rfq_history_append": (jobs.rfq_history_append_job, H.RFQ_HISTORY_SQL),
    "rfq_history_search": (jobs.rfq_history_search_job, H.RFQ_HISTORY_SEARCH_SQL),
    "rfq_history_replay": (jobs.rfq_history_replay_job, H.RFQ_HISTORY_REPLAY_SQL),
    "rfq_stream_source": (jobs.rfq_stream_source_job, P.ACCEPTED_REQUESTS_SQL),
    "rfq_stream_enrich": (jobs.rfq_stream_enrich_job, E.ENRICHED_REQUESTS_SQL),
    "rfq_stream_reject_counts": (jobs.rfq_stream_reject_counts_job, H.RFQ_STREAM_REJECT_COUNTS_SQL),
    "rfq_stream_hourly_security_counts": (jobs.rfq_stream_hourly_security_counts_job, H.RFQ_HOURLY_SECURITY_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), sql, duck(tables))
