"""Independent SQL (DuckDB dialect) for the trade reports, written directly
from each report's definition over the raw tables; tests compare the Spark
reports with it."""

SECURITY_DAILY_STATS_SQL = """
SELECT security_id, trade_date, count(*) AS trades, sum(last_qty)::BIGINT AS volume,
  CASE WHEN coalesce(sum(last_qty) FILTER (WHERE last_px IS NOT NULL), 0) = 0 THEN NULL
       ELSE (sum(last_qty * CAST(last_px AS DECIMAL(18,6))) FILTER (WHERE last_px IS NOT NULL))::DOUBLE
            / sum(last_qty) FILTER (WHERE last_px IS NOT NULL) END AS vwap,
  min(last_px) AS min_px, max(last_px) AS max_px,
  sum(last_qty) FILTER (WHERE side = 1)::BIGINT AS buy_volume,
  sum(last_qty) FILTER (WHERE side = 2)::BIGINT AS sell_volume,
  count(DISTINCT customer_id) AS customers
FROM trade_reports WHERE security_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY security_id, trade_date
"""

SECURITY_WEEKLY_VWAP_SQL = """
SELECT security_id, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, sum(last_qty)::BIGINT AS volume,
  CASE WHEN sum(last_qty) = 0 THEN NULL
       ELSE sum(last_qty * CAST(last_px AS DECIMAL(18,6)))::DOUBLE / sum(last_qty) END AS vwap
FROM trade_reports
WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND last_qty IS NOT NULL AND last_px IS NOT NULL
GROUP BY 1, 2
"""

SECURITY_LIQUIDITY_CALENDAR_SQL = """
WITH days AS (
  SELECT DISTINCT security_id, CAST(d AS DATE) AS day
  FROM successful_trade_reports, generate_series(trade_date, trade_date + 6, INTERVAL 1 DAY) g(d)
  WHERE security_id IS NOT NULL AND trade_date IS NOT NULL
)
SELECT days.security_id, days.day, count(*) AS liquidity_trades, count(*) >= 3 AS is_liquid
FROM days JOIN successful_trade_reports s
  ON s.security_id = days.security_id AND s.trade_date BETWEEN days.day - 6 AND days.day
GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_BIAS_SQL = """
WITH g AS (
  SELECT customer_id, security_id, trader_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
    sum(last_qty) FILTER (WHERE side = 1)::BIGINT AS buy_volume,
    sum(last_qty) FILTER (WHERE side = 2)::BIGINT AS sell_volume,
    count(*) FILTER (WHERE side = 1) AS b, count(*) FILTER (WHERE side = 2) AS s
  FROM successful_trade_reports
  WHERE customer_id IS NOT NULL AND security_id IS NOT NULL AND trade_date IS NOT NULL AND last_qty IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT customer_id, security_id, trader_id, month_start, buy_volume, sell_volume,
  CASE WHEN b > 0 AND s > 0 THEN 'two_sided' WHEN b > 0 THEN 'buy_only' WHEN s > 0 THEN 'sell_only' ELSE 'no_trades' END AS status,
  CASE WHEN b > 0 AND s > 0 THEN CASE WHEN sell_volume <> 0 THEN buy_volume::DOUBLE / sell_volume END
       WHEN s > 0 THEN 0.0 END AS bias
FROM g
"""

ENTITY_YTD_POSITIONS_LATEST_SQL = """
WITH d AS (SELECT max(trade_date) AS as_of FROM trade_reports)
SELECT entity_id, security_id, count(*) AS trades, sum(last_qty)::BIGINT AS volume,
  sum(last_qty) FILTER (WHERE side = 1)::BIGINT AS buy_volume,
  sum(last_qty) FILTER (WHERE side = 2)::BIGINT AS sell_volume
FROM trade_reports, d
WHERE security_id IS NOT NULL AND trade_date BETWEEN CAST(date_trunc('year', d.as_of) AS DATE) AND d.as_of
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SECURITY_MONTH_SQL = """
WITH v AS (
  SELECT security_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, customer_id,
         sum(last_qty)::BIGINT AS volume
  FROM trade_reports
  WHERE security_id IS NOT NULL AND customer_id IS NOT NULL AND trade_date IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY security_id, month_start ORDER BY volume DESC NULLS LAST, customer_id) AS rank
  FROM v
)
SELECT security_id, month_start, rank::INTEGER AS rank, customer_id, volume FROM r WHERE rank <= 10
"""

SECURITY_MEDIAN_PRICE_WEEK_SQL = """
SELECT security_id, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, count(*) AS prices,
       median(last_px) AS median_px
FROM trade_reports WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND last_px IS NOT NULL
GROUP BY 1, 2
"""

ENTITY_MONTHLY_VOLUME_ROLLUP_SQL = """
WITH t AS (SELECT entity_id, security_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, last_qty
           FROM trade_reports WHERE trade_date IS NOT NULL)
SELECT 'entity_security_month' AS level, entity_id, security_id, month_start, count(*) AS trades, sum(last_qty)::BIGINT AS volume
FROM t GROUP BY entity_id, security_id, month_start
UNION ALL
SELECT 'entity_month', entity_id, NULL, month_start, count(*), sum(last_qty)::BIGINT FROM t GROUP BY entity_id, month_start
UNION ALL
SELECT 'entity', entity_id, NULL, NULL, count(*), sum(last_qty)::BIGINT FROM t GROUP BY entity_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), sum(last_qty)::BIGINT FROM t
"""

SECURITY_ACTIVITY_SUMMARY_SQL = """
WITH ok AS (SELECT security_id, count(*) AS n FROM successful_trade_reports GROUP BY 1)
SELECT t.security_id, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
  count(*) AS trades, sum(last_qty)::BIGINT AS volume, count(DISTINCT customer_id) AS customers,
  coalesce(any_value(ok.n), 0) AS successful_trades,
  100.0 * coalesce(any_value(ok.n), 0) / count(*) AS success_pct
FROM trade_reports t LEFT JOIN ok ON ok.security_id = t.security_id
WHERE t.security_id IS NOT NULL GROUP BY t.security_id
"""

CUSTOMER_ACTIVITY_PROFILE_SQL = """
WITH ok AS (SELECT customer_id, count(*) AS n FROM successful_trade_reports GROUP BY 1)
SELECT t.customer_id, count(*) AS trades, sum(last_qty)::BIGINT AS volume,
  count(DISTINCT security_id) AS securities, count(DISTINCT trader_id) AS traders,
  min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
  100.0 * coalesce(any_value(ok.n), 0) / count(*) AS success_pct
FROM trade_reports t LEFT JOIN ok ON ok.customer_id = t.customer_id
WHERE t.customer_id IS NOT NULL GROUP BY t.customer_id
"""

TRADER_ACTIVITY_REPORT_SQL = """
WITH names AS (SELECT trader_id, min(trim(trader_name)) AS trader_name FROM counterparties
               WHERE trader_name IS NOT NULL GROUP BY 1)
SELECT t.trader_id, any_value(names.trader_name) AS trader_name, count(*) AS trades, sum(last_qty)::BIGINT AS volume,
  count(DISTINCT customer_id) AS customers, count(DISTINCT security_id) AS securities
FROM trade_reports t LEFT JOIN names ON names.trader_id = t.trader_id GROUP BY t.trader_id
"""

ENTITY_TRADER_ROSTER_SQL = """
WITH n AS (
  SELECT legal_entity_id, trim(legal_entity_name) AS name, count(*) AS c FROM counterparties
  WHERE legal_entity_name IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT legal_entity_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY legal_entity_id ORDER BY c DESC, name) AS r FROM n) WHERE r = 1
), rows AS (SELECT entity_id, count(*) AS c FROM trade_reports GROUP BY 1)
SELECT e.legal_entity_id, best.name AS legal_entity_name, e.traders, coalesce(rows.c, 0) AS trade_rows
FROM (SELECT legal_entity_id, count(DISTINCT trader_id) AS traders FROM counterparties GROUP BY 1) e
LEFT JOIN best ON best.legal_entity_id = e.legal_entity_id
LEFT JOIN rows ON rows.entity_id = e.legal_entity_id
"""

LATE_TRADE_BOOKINGS_SQL = """
WITH b AS (
  SELECT trade_date, CAST(try_strptime(transact_time, '%Y%m%d-%H:%M:%S') AS DATE) AS booked
  FROM trade_reports
  WHERE trade_date IS NOT NULL AND regexp_full_match(transact_time, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT trade_date, count(*) AS trades, count(*) FILTER (WHERE booked > trade_date) AS late_trades,
  max(booked - trade_date)::INTEGER AS max_delay_days
FROM b WHERE booked IS NOT NULL GROUP BY trade_date
"""

TRADE_DAILY_ROLLUP_SQL = """
SELECT trade_date, security_id, entity_id, trader_id, customer_id, count(*) AS trades,
  coalesce(sum(last_qty), 0)::BIGINT AS volume,
  coalesce(sum(last_qty * CAST(last_px AS DECIMAL(18,6))), 0)::DOUBLE AS notional,
  sum(last_qty) FILTER (WHERE side = 1)::BIGINT AS buy_volume,
  sum(last_qty) FILTER (WHERE side = 2)::BIGINT AS sell_volume
FROM trade_reports WHERE trade_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

TRADING_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT customer_id AS c, trader_id AS t FROM trade_reports WHERE customer_id IS NOT NULL
), reach(c, root) AS (
  SELECT DISTINCT c, c FROM edges
  UNION
  SELECT e2.c, r.root FROM reach r JOIN edges e1 ON e1.c = r.c JOIN edges e2 ON e2.t = e1.t
), comp AS (SELECT c, min(root) AS component_id FROM reach GROUP BY c)
SELECT 'customer' AS node_type, c AS node_id, component_id FROM comp
UNION ALL
SELECT 'trader', e.t, min(comp.component_id) FROM edges e JOIN comp ON comp.c = e.c GROUP BY e.t
"""
