"""Independent SQL (DuckDB dialect) for the enriched requests.

A direct statement of each statistic as a correlated aggregate over the raw
trade tables, with no rollup and no prefix sums, so that tests can check the
Spark plan against an independent formulation.  ``requests`` must be a view
or CTE of parsed requests.
"""

from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL

_PERIOD_COLUMNS = """
    CAST(date_trunc('week', as_of) AS DATE) - 7 AS pw_start,
    CAST(date_trunc('week', as_of) AS DATE) - 1 AS pw_end,
    CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS pm_start,
    CAST(date_trunc('month', as_of) AS DATE) - 1 AS pm_end,
    CAST(date_trunc('year', as_of) - INTERVAL 1 YEAR AS DATE) AS py_start,
    CAST(date_trunc('year', as_of) AS DATE) - 1 AS py_end,
    CAST(date_trunc('year', as_of) AS DATE) AS ytd_start,
    CAST(as_of - INTERVAL 12 MONTH AS DATE) + 1 AS ty_start
"""

_ENRICHED_TEMPLATE = f"""
WITH r AS (SELECT *, {_PERIOD_COLUMNS} FROM requests),
m AS (
SELECT r.*,
  (SELECT count(*) FROM trade_reports t WHERE t.entity_id = r.entity_id AND t.security_id = r.security_id
     AND t.trade_date = r.as_of) AS entity_trades_today,
  (SELECT count(*) FROM trade_reports t WHERE t.entity_id = r.entity_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.as_of - 6 AND r.as_of) AS entity_trades_week,
  (SELECT count(*) FROM trade_reports t WHERE t.entity_id = r.entity_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.ty_start AND r.as_of) AS entity_trades_year,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.entity_id = r.entity_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.ytd_start AND r.as_of)::BIGINT AS entity_volume_ytd,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.py_start AND r.py_end)::BIGINT AS security_volume_year,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end)::BIGINT AS security_volume_month,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end)::BIGINT AS security_volume_week,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.trader_id = r.trader_id
     AND t.trade_date BETWEEN r.py_start AND r.py_end)::BIGINT AS overall_volume_year,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.trader_id = r.trader_id
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end)::BIGINT AS overall_volume_month,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.trader_id = r.trader_id
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end)::BIGINT AS overall_volume_week,
  (SELECT CASE WHEN coalesce(sum(last_qty), 0) = 0 THEN 0.0
               ELSE sum(last_qty * CAST(last_px AS DECIMAL(18,6)))::DOUBLE / sum(last_qty) END
     FROM trade_reports t WHERE t.security_id = r.security_id AND t.last_qty IS NOT NULL AND t.last_px IS NOT NULL
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS vwap_week,
  (SELECT count(*) FILTER (WHERE side = 1) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id AND t.last_qty IS NOT NULL
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end) AS m_buy_rows,
  (SELECT count(*) FILTER (WHERE side = 2) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id AND t.last_qty IS NOT NULL
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end) AS m_sell_rows,
  (SELECT sum(last_qty) FILTER (WHERE side = 1) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end) AS m_buys,
  (SELECT sum(last_qty) FILTER (WHERE side = 2) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end) AS m_sells,
  (SELECT count(*) FILTER (WHERE side = 1) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id AND t.last_qty IS NOT NULL
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS w_buy_rows,
  (SELECT count(*) FILTER (WHERE side = 2) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id AND t.last_qty IS NOT NULL
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS w_sell_rows,
  (SELECT sum(last_qty) FILTER (WHERE side = 1) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS w_buys,
  (SELECT sum(last_qty) FILTER (WHERE side = 2) FROM successful_trade_reports t WHERE t.customer_id = r.customer_id
     AND t.trader_id = r.trader_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS w_sells,
  (SELECT count(*) FROM trade_reports) AS n_all,
  (SELECT count(*) FROM successful_trade_reports) AS n_ok,
  (SELECT count(*) FROM trade_reports t WHERE t.customer_id = r.customer_id) AS n_customer,
  (SELECT count(*) FROM successful_trade_reports s WHERE s.customer_id = r.customer_id
     AND s.trader_id = r.trader_id) AS n_customer_ok,
  (SELECT count(*) FROM successful_trade_reports t WHERE t.security_id = r.security_id
     AND t.trade_date BETWEEN r.as_of - 6 AND r.as_of) AS liquidity_trades
FROM r
)
SELECT LEAD_COLUMNS, as_of, rfq_id, security_id, trader_id, entity_id, quantity, price, side, customer_id,
  entity_trades_today, entity_trades_week, entity_trades_year, entity_volume_ytd,
  security_volume_year, security_volume_month, security_volume_week,
  overall_volume_year, overall_volume_month, overall_volume_week, vwap_week,
  CASE WHEN m_buy_rows > 0 AND m_sell_rows > 0 THEN CASE WHEN m_sells <> 0 THEN m_buys::DOUBLE / m_sells END
       WHEN m_sell_rows > 0 THEN 0.0 END AS bias_month,
  CASE WHEN m_buy_rows > 0 AND m_sell_rows > 0 THEN 'two_sided' WHEN m_buy_rows > 0 THEN 'buy_only'
       WHEN m_sell_rows > 0 THEN 'sell_only' ELSE 'no_trades' END AS bias_month_status,
  CASE WHEN w_buy_rows > 0 AND w_sell_rows > 0 THEN CASE WHEN w_sells <> 0 THEN w_buys::DOUBLE / w_sells END
       WHEN w_sell_rows > 0 THEN 0.0 END AS bias_week,
  CASE WHEN w_buy_rows > 0 AND w_sell_rows > 0 THEN 'two_sided' WHEN w_buy_rows > 0 THEN 'buy_only'
       WHEN w_sell_rows > 0 THEN 'sell_only' ELSE 'no_trades' END AS bias_week_status,
  CASE WHEN n_all > 0 THEN 100.0 * n_ok / n_all END AS success_pct,
  CASE WHEN n_customer > 0 THEN 100.0 * n_customer_ok / n_customer END AS customer_success_pct,
  liquidity_trades, liquidity_trades >= 3 AS is_liquid
FROM m
"""



def enriched_requests_from_parsed_sql(lead_columns: str = "line_id, received_at") -> str:
    """Enrichment of a ``requests`` view; ``lead_columns`` come first."""
    return _ENRICHED_TEMPLATE.replace("LEAD_COLUMNS", lead_columns)


ENRICHED_REQUESTS_FROM_PARSED_SQL = enriched_requests_from_parsed_sql()

ENRICHED_REQUESTS_SQL = f"WITH requests AS ({ACCEPTED_REQUESTS_SQL}) SELECT * FROM ({ENRICHED_REQUESTS_FROM_PARSED_SQL})"
