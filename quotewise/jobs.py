"""Runnable jobs: one function per published query.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs whose purpose
is to write a table (backfills, loads, streams) write it under the session's
checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators import metrics as M
from quotewise.plans import checks as C
from quotewise.plans import request_reports as Q
from quotewise.plans import trade_reports as R
from quotewise.ml.segments import customer_segments
from quotewise.ml.success_model import train_and_score
from quotewise.plans.enrich import CustomMetric, enrich
from quotewise.plans.request_prices import last_trades, price_context
from quotewise.plans.synthetic import synthetic_trades
from quotewise.plans.trade_history import merge_drop_lines, merge_reports
from quotewise.plans.trade_history import read_history as read_merged_history
from quotewise.plans.trade_versions import latest_versions
from quotewise.sinks.trade_reports import export_reports, numbered_reports, report_json
from quotewise.plans.periods import period_totals
from quotewise.operators.rollup import trade_daily_rollup_view
from quotewise.plans.rollup_table import read_daily_rollup, refresh_daily_rollup
from quotewise.plans.components import trading_components
from quotewise.plans.backfill import ENRICHED_COLUMNS, backfill_enriched, read_backfill
from quotewise.plans.history import append_history, read_history, replay, search_history
from quotewise.plans.trade_feed import load_trade_drops, make_stream_loader, read_loaded_trades, trade_feed_file_audit
from quotewise.session import materialize, new_work_dir
from quotewise.sinks.metadata import json_lines_publisher, metadata_json
from quotewise.sources.requests import REQUEST_COLUMNS
from quotewise.streaming.intake import make_intake, read_lines
from quotewise.streaming.rfq import HOURLY_COUNTS_SCHEMA, REJECT_COUNTS_SCHEMA, RfqTables, make_batch_handler
from quotewise.streaming.sources import run_until_caught_up, table_stream
from quotewise.streaming.tables import append_new_rows, read_rows
from quotewise.sources import tables as T
from quotewise.sources.requests import parse_requests, reject_requests, side_flags
from quotewise.sources.static import counterparty_pairs, valid_instruments


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(T.rfq_lines(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> M.TradeHistory:
    return M.TradeHistory(T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir))


# ------------------------------------------------------------------ requests


def rfq_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted request lines as typed requests."""
    return _requests(spark, tables_dir)


def rfq_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines that cannot be used, with the reason, written to a
    quarantine table (partitioned by arrival month) and read back."""
    quarantine = new_work_dir(spark, "rfq_quarantine")
    rejects = reject_requests(T.rfq_lines(spark, tables_dir))
    append_new_rows(rejects, quarantine, key="line_id", date_col="received_at", batch_id=0)
    return read_rows(spark, quarantine, rejects.columns, rejects.schema)


def rfq_side_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell flags of accepted requests."""
    return side_flags(_requests(spark, tables_dir))


# ------------------------------------------------------------------ enrichment


def rfq_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted request with every statistic and the liquidity flag."""
    return enrich(
        _requests(spark, tables_dir),
        T.trade_reports(spark, tables_dir),
        T.successful_trade_reports(spark, tables_dir),
        materialize_inputs=True,
    )


def _metric_columns(spark: SparkSession, tables_dir: str, fn, columns: list[str]) -> DataFrame:
    out = fn(_requests(spark, tables_dir), _history(spark, tables_dir))
    return out.select("line_id", *columns)


def entity_trade_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the request's entity in its security: today, trailing week and year."""
    return _metric_columns(spark, tables_dir, M.with_entity_trade_counts, M.ENTITY_COUNT_COLUMNS)


def entity_volume_ytd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date volume of the request's entity in its security."""
    return _metric_columns(spark, tables_dir, M.with_entity_volume_ytd, ["entity_volume_ytd"])


def customer_security_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer volume in the security over the previous calendar year, month, week."""
    return _metric_columns(spark, tables_dir, M.with_customer_security_volume, M.SECURITY_VOLUME_COLUMNS)


def customer_trader_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer volume with the trader over the previous calendar year, month, week."""
    return _metric_columns(spark, tables_dir, M.with_customer_trader_volume, M.OVERALL_VOLUME_COLUMNS)


def security_vwap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-week volume-weighted average price of the request's security."""
    return _metric_columns(spark, tables_dir, M.with_security_vwap, ["vwap_week"])


def trade_side_bias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy/sell volume ratio of customer, trader and security, previous month and week."""
    return _metric_columns(spark, tables_dir, M.with_trade_side_bias, M.BIAS_COLUMNS)


def success_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall share of trade reports that succeeded, on every request."""
    return _metric_columns(spark, tables_dir, M.with_success_rate, ["success_pct"])


def customer_success_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the customer's reports that succeeded with the trader."""
    return _metric_columns(spark, tables_dir, M.with_customer_success_rate, ["customer_success_pct"])


def security_liquidity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful trades of the security in the trailing week and the liquidity flag."""
    return _metric_columns(spark, tables_dir, M.with_security_liquidity, ["liquidity_trades", "is_liquid"])


def period_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds, trades and volume of the seven periods of every request as-of date."""
    dates = _requests(spark, tables_dir).select("as_of").distinct()
    return period_totals(dates, T.trade_reports(spark, tables_dir))


# ------------------------------------------------------------------ trade reports


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trade_reports(spark, tables_dir)


def trade_daily_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll trades up by day and keys into a table partitioned by trade_date."""
    table_dir = new_work_dir(spark, "trade_daily_rollup")
    refresh_daily_rollup(_trades(spark, tables_dir), table_dir)
    return trade_daily_rollup_view(read_daily_rollup(spark, table_dir))


def security_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market statistics per security."""
    return R.security_daily_stats(_trades(spark, tables_dir))


def security_weekly_vwap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VWAP of every security for every week."""
    return R.security_weekly_vwap(_trades(spark, tables_dir))


def security_liquidity_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day successful trades and liquidity per security and day."""
    return R.security_liquidity_calendar(T.successful_trade_reports(spark, tables_dir))


def customer_monthly_bias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buy/sell bias per customer, trader and security."""
    return R.customer_monthly_bias(T.successful_trade_reports(spark, tables_dir))


def entity_ytd_positions_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Year-to-date positions at ``as_of`` (default: the latest trade date)."""
    trades = _trades(spark, tables_dir)
    if as_of is None:
        latest = trades.agg(F.max("trade_date").alias("d")).first()
        as_of = latest.d.isoformat() if latest and latest.d else "1970-01-01"
    return R.entity_ytd_positions(trades, as_of)


def top_customers_by_security_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest customers by volume per security and month."""
    return R.top_customers_by_security_month(_trades(spark, tables_dir))


def security_median_price_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact weekly median price per security."""
    return R.security_median_price_week(_trades(spark, tables_dir))


def security_price_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly price percentiles per security."""
    return R.security_price_quantiles_approx(_trades(spark, tables_dir))


def security_distinct_customers_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per security and month."""
    return R.security_distinct_customers_approx(_trades(spark, tables_dir))


def entity_monthly_volume_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume by entity, month and security with subtotals."""
    return R.entity_monthly_volume_rollup(_trades(spark, tables_dir))


def security_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per traded security."""
    return R.security_activity_summary(_trades(spark, tables_dir), T.successful_trade_reports(spark, tables_dir))


def customer_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer."""
    return R.customer_activity_profile(_trades(spark, tables_dir), T.successful_trade_reports(spark, tables_dir))


def trader_activity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader activity with the listed name."""
    return R.trader_activity_report(_trades(spark, tables_dir), T.counterparties(spark, tables_dir))


def entity_trader_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed entity: name, traders and trade reports."""
    return R.entity_trader_roster(T.counterparties(spark, tables_dir), _trades(spark, tables_dir))


def late_trade_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades booked after their trade date, per trade date."""
    return R.late_trade_bookings(_trades(spark, tables_dir))


# ------------------------------------------------------------------ checks


def trade_report_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine trade rows that break the schema; count them per id and reason."""
    quarantine = new_work_dir(spark, "trade_report_quarantine")
    C.failing_trade_rows(_trades(spark, tables_dir)).write.mode("overwrite").parquet(quarantine)
    return C.trade_report_validate(spark.read.parquet(quarantine))


def successful_subset_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful report ids missing from the full trade reports."""
    return C.successful_subset_check(T.successful_trade_reports(spark, tables_dir), _trades(spark, tables_dir))


def trade_counterparty_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with an unlisted trader or a mismatching entity."""
    return C.trade_counterparty_check(_trades(spark, tables_dir), T.counterparties(spark, tables_dir))


def trade_instrument_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security codes in trades that are not valid listed instruments."""
    return C.trade_instrument_check(_trades(spark, tables_dir), valid_instruments(T.instruments(spark, tables_dir)))


def trade_price_band_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced outside the band around the reference price."""
    return C.trade_price_band_check(_trades(spark, tables_dir), valid_instruments(T.instruments(spark, tables_dir)))


def trade_report_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every trade report."""
    return latest_versions(_trades(spark, tables_dir))


def trade_repeat_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated trade report ids: copies, resends, versions."""
    return C.trade_repeat_report(_trades(spark, tables_dir))


def counterparty_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traders listed more than once in the counterparty list."""
    return C.counterparty_conflicts(T.counterparties(spark, tables_dir))


def instrument_duplicate_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISINs listed more than once among the valid instruments."""
    return C.instrument_duplicate_listings(valid_instruments(T.instruments(spark, tables_dir)))


def rfq_counterparty_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with an unlisted trader or mismatching entity."""
    return C.rfq_counterparty_check(_requests(spark, tables_dir), T.counterparties(spark, tables_dir))


def rfq_unknown_instruments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests without a valid listed instrument."""
    return C.rfq_unknown_instruments(_requests(spark, tables_dir), valid_instruments(T.instruments(spark, tables_dir)))


# ------------------------------------------------------------------ static lists


def counterparty_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trader and legal entity id of every counterparty row."""
    return counterparty_pairs(T.counterparties(spark, tables_dir))


def instrument_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISIN and price of instrument rows whose price starts with a digit."""
    return valid_instruments(T.instruments(spark, tables_dir))


# ------------------------------------------------------------------ request reports


def rfq_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per as-of day request line counts and accepted request totals."""
    return Q.rfq_daily_summary(T.rfq_lines(spark, tables_dir))


def rfq_reject_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected request lines per day and reason."""
    return Q.rfq_reject_reasons(reject_requests(T.rfq_lines(spark, tables_dir)))


def rfq_weekly_entity_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly request flow per legal entity."""
    return Q.rfq_weekly_entity_flow(_requests(spark, tables_dir))


def rfq_top_securities_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most requested securities per month."""
    return Q.rfq_top_securities_month(_requests(spark, tables_dir))


def rfq_heavy_customers_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sending more than 1% of a month's requests."""
    return Q.rfq_heavy_customers(_requests(spark, tables_dir))


def rfq_illiquid_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's requests that asked for an illiquid security."""
    return Q.rfq_illiquid_share(_requests(spark, tables_dir), _history(spark, tables_dir))


def rfq_price_vs_vwap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted price against the previous-week VWAP."""
    return Q.rfq_price_vs_vwap(_requests(spark, tables_dir), _history(spark, tables_dir))


def rfq_last_trade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and time of the last trade before each request arrived."""
    return last_trades(_requests(spark, tables_dir), _trades(spark, tables_dir))


def rfq_price_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, lowest and highest price of each request's security over three periods."""
    return price_context(materialize(_requests(spark, tables_dir)), _trades(spark, tables_dir))


# ------------------------------------------------------------------ loads, sinks, history, streams


def trades_json_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw trade report drops into typed trades, quarantining bad lines."""
    table_dir = new_work_dir(spark, "trade_drops")
    load_trade_drops(T.trade_report_lines(spark, tables_dir), table_dir)
    return read_loaded_trades(spark, table_dir)


def trade_history_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade reports and newly dropped ones as one history, each report once."""
    table_dir = new_work_dir(spark, "trade_history")
    merge_reports(T.trade_reports(spark, tables_dir), table_dir, "trade_reports")
    merge_drop_lines(T.trade_report_lines(spark, tables_dir), table_dir)
    return read_merged_history(spark, table_dir)


def rfq_text_stream_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare request texts taken in from a stream, with lasting ids and times."""
    table_dir = new_work_dir(spark, "rfq_text_intake")
    texts = table_stream(spark, T.table_path(tables_dir, "rfq_lines")).select("line")
    run_until_caught_up(texts, make_intake(table_dir), f"{table_dir}/checkpoint")
    return read_lines(spark, table_dir)


def trade_feed_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: lines, blank, loaded, quarantined, missing customer or date."""
    return trade_feed_file_audit(T.trade_report_lines(spark, tables_dir))


def trade_feed_stream_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trade report drops as a stream into the typed trade table."""
    work = new_work_dir(spark, "trade_feed_stream")
    stream = table_stream(spark, T.table_path(tables_dir, "trade_report_lines"))
    run_until_caught_up(stream, make_stream_loader(work), f"{work}/checkpoint")
    return read_loaded_trades(spark, work)


def metadata_json_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every enriched request as one JSON line; returns what was published."""
    folder = new_work_dir(spark, "metadata_json")
    published = materialize(metadata_json(rfq_enrich_job(spark, tables_dir)))
    json_lines_publisher(folder)(published, 0)
    return published.select("line_id", "json")


def rfq_enrich_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests for every as-of day, kept as a table by day."""
    table_dir = new_work_dir(spark, "rfq_enrich_backfill")
    backfill_enriched(
        _requests(spark, tables_dir),
        T.trade_reports(spark, tables_dir),
        T.successful_trade_reports(spark, tables_dir),
        table_dir,
    )
    return read_backfill(spark, table_dir)


def rfq_history_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every request line once to the request history."""
    history_dir = new_work_dir(spark, "rfq_history")
    append_history(T.rfq_lines(spark, tables_dir), history_dir)
    return read_history(spark, history_dir)


def rfq_history_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's accepted requests from the history, numbered oldest first."""
    history_dir = new_work_dir(spark, "rfq_history")
    append_history(T.rfq_lines(spark, tables_dir), history_dir)
    return search_history(read_history(spark, history_dir))


def rfq_history_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the commands' requests from the history, enriched as of the replay date."""
    history_dir = new_work_dir(spark, "rfq_history")
    append_history(T.rfq_lines(spark, tables_dir), history_dir)
    return replay(
        T.replay_commands(spark, tables_dir),
        read_history(spark, history_dir),
        T.trade_reports(spark, tables_dir),
        T.successful_trade_reports(spark, tables_dir),
        materialize_inputs=True,
    )


def _run_rfq_stream(spark: SparkSession, tables_dir: str, job: str, enrich_requests: bool, counts: bool = False) -> RfqTables:
    work = new_work_dir(spark, job)
    tables = RfqTables(f"{work}/tables")
    history = None
    publisher = None
    if enrich_requests:
        history = _history(spark, tables_dir)
        history = M.TradeHistory(history.trades, history.successful, materialize=True)
        publisher = json_lines_publisher(f"{work}/published")
    stream = table_stream(spark, T.table_path(tables_dir, "rfq_lines"))
    run_until_caught_up(stream, make_batch_handler(tables, history, publisher, counts=counts), f"{work}/checkpoint")
    return tables


def rfq_stream_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines read as a stream into typed requests, each line id once."""
    tables = _run_rfq_stream(spark, tables_dir, "rfq_stream_source", enrich_requests=False)
    return read_rows(spark, tables.requests, REQUEST_COLUMNS)


def rfq_stream_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job: stream, parse, enrich, publish and quarantine."""
    tables = _run_rfq_stream(spark, tables_dir, "rfq_stream_enrich", enrich_requests=True)
    return read_rows(spark, tables.enriched, ENRICHED_COLUMNS)


def rfq_stream_reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rejected lines per as-of day and reason."""
    tables = _run_rfq_stream(spark, tables_dir, "rfq_stream_reject_counts", enrich_requests=False, counts=True)
    return read_rows(spark, tables.reject_counts, ["as_of", "reason", "lines"], REJECT_COUNTS_SCHEMA)


def rfq_stream_hourly_security_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests per security and arrival hour, from the stream."""
    tables = _run_rfq_stream(spark, tables_dir, "rfq_stream_hourly_security_counts", enrich_requests=False, counts=True)
    return read_rows(spark, tables.hourly_counts, ["window_start", "security_id", "requests", "buys", "sells"], HOURLY_COUNTS_SCHEMA)


# ------------------------------------------------------------------ generator, export, custom metric, models


def synthetic_trades_job(spark: SparkSession, tables_dir: str, seed: int = 42, end_time: str = "2025-01-01T00:00:00") -> DataFrame:
    """Seeded trade reports for every counterparty and instrument pair."""
    return synthetic_trades(
        counterparty_pairs(T.counterparties(spark, tables_dir)),
        valid_instruments(T.instruments(spark, tables_dir)),
        seed=seed,
        end_time=end_time,
    )


def trade_report_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade reports as FIX-style JSON lines numbered in booking order; also
    written to a folder in that order."""
    numbered = numbered_reports(T.trade_reports(spark, tables_dir))
    export_reports(numbered, new_work_dir(spark, "trade_report_export"))
    return numbered.select("pos", report_json().alias("json"))


def custom_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests plus two user statistics: the customer's trades in
    the security last month, and the largest single trade in the security
    last week."""
    custom = [
        CustomMetric("customer_security_trades_month", ["customer_id", "security_id"], "previous_month", value=F.lit(1), default=0),
        CustomMetric("largest_trade_week", ["security_id"], "previous_week", aggregate=F.max("last_qty")),
    ]
    return enrich(
        _requests(spark, tables_dir),
        T.trade_reports(spark, tables_dir),
        T.successful_trade_reports(spark, tables_dir),
        custom=custom,
        materialize_inputs=True,
    )


def trade_success_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on reports before mid-2024 and score the later report ids."""
    return train_and_score(
        T.trade_reports(spark, tables_dir),
        T.successful_trade_reports(spark, tables_dir),
        new_work_dir(spark, "trade_success_model"),
    )


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered by trading profile."""
    return customer_segments(T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir))


def counterparty_trading_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and traders grouped into components linked through trades."""
    return trading_components(T.trade_reports(spark, tables_dir))
