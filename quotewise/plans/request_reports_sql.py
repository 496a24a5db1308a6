"""Independent SQL (DuckDB dialect) for the request reports and the
per-statistic request queries."""

from quotewise.plans.enrich_sql import ENRICHED_REQUESTS_SQL
from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL, CLASSIFIED_REQUEST_LINES_SQL, REJECTED_REQUEST_LINES_SQL

REQUEST_SIDE_FLAGS_SQL = f"""
SELECT line_id, side, coalesce(side = 'B', false) AS is_buy, coalesce(side = 'S', false) AS is_sell
FROM ({ACCEPTED_REQUESTS_SQL})
"""

RFQ_DAILY_SUMMARY_SQL = f"""
SELECT as_of, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE reason IS NULL AND side = 'B') AS buys,
  count(*) FILTER (WHERE reason IS NULL AND side = 'S') AS sells,
  count(*) FILTER (WHERE reason IS NULL AND (side IS NULL OR side NOT IN ('B', 'S'))) AS other_side,
  count(DISTINCT customer_id) FILTER (WHERE reason IS NULL) AS customers,
  count(DISTINCT security_id) FILTER (WHERE reason IS NULL) AS securities,
  sum(quantity) FILTER (WHERE reason IS NULL)::BIGINT AS requested_qty
FROM ({CLASSIFIED_REQUEST_LINES_SQL}) GROUP BY as_of
"""

RFQ_REJECT_REASONS_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS as_of, reason, count(*) AS lines, min(line_id) AS first_line_id
FROM ({REJECTED_REQUEST_LINES_SQL}) GROUP BY 1, 2
"""

RFQ_WEEKLY_ENTITY_FLOW_SQL = f"""
SELECT entity_id, CAST(date_trunc('week', as_of) AS DATE) AS week_start, count(*) AS requests,
  count(*) FILTER (WHERE side = 'B') AS buy_requests, count(*) FILTER (WHERE side = 'S') AS sell_requests,
  sum(quantity) FILTER (WHERE side = 'B')::BIGINT AS buy_qty, sum(quantity) FILTER (WHERE side = 'S')::BIGINT AS sell_qty,
  sum(quantity * CAST(price AS DECIMAL(24,9)))::DOUBLE AS notional
FROM ({ACCEPTED_REQUESTS_SQL}) GROUP BY 1, 2
"""

RFQ_TOP_SECURITIES_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', as_of) AS DATE) AS month_start, security_id, count(*) AS requests
  FROM ({ACCEPTED_REQUESTS_SQL}) WHERE security_id IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY requests DESC, security_id) AS rank FROM c)
SELECT month_start, rank::INTEGER AS rank, security_id, requests FROM r WHERE rank <= 20
"""

RFQ_ILLIQUID_SHARE_SQL = f"""
SELECT as_of, count(*) AS requests, count(*) FILTER (WHERE NOT is_liquid) AS illiquid,
  100.0 * count(*) FILTER (WHERE NOT is_liquid) / count(*) AS illiquid_pct
FROM ({ENRICHED_REQUESTS_SQL}) GROUP BY as_of
"""

RFQ_PRICE_VS_VWAP_SQL = f"""
SELECT line_id, price, vwap_week,
  CASE WHEN vwap_week <> 0.0 THEN price - vwap_week END AS difference,
  CASE WHEN vwap_week <> 0.0 THEN (price - vwap_week) / vwap_week END AS relative
FROM ({ENRICHED_REQUESTS_SQL})
"""


def enriched_columns_sql(*columns: str) -> str:
    """line_id and the given statistics of the enriched requests."""
    return f"SELECT line_id, {', '.join(columns)} FROM ({ENRICHED_REQUESTS_SQL})"


PERIOD_FILTER_SQL = f"""
WITH d AS (SELECT DISTINCT as_of FROM ({ACCEPTED_REQUESTS_SQL})),
p AS (
  SELECT as_of, 'today' AS period, as_of AS period_start, as_of AS period_end FROM d
  UNION ALL SELECT as_of, 'trailing_week', as_of - 6, as_of FROM d
  UNION ALL SELECT as_of, 'trailing_year', CAST(as_of - INTERVAL 12 MONTH AS DATE) + 1, as_of FROM d
  UNION ALL SELECT as_of, 'year_to_date', CAST(date_trunc('year', as_of) AS DATE), as_of FROM d
  UNION ALL SELECT as_of, 'previous_week', CAST(date_trunc('week', as_of) AS DATE) - 7, CAST(date_trunc('week', as_of) AS DATE) - 1 FROM d
  UNION ALL SELECT as_of, 'previous_month', CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', as_of) AS DATE) - 1 FROM d
  UNION ALL SELECT as_of, 'previous_year', CAST(date_trunc('year', as_of) - INTERVAL 1 YEAR AS DATE), CAST(date_trunc('year', as_of) AS DATE) - 1 FROM d
)
SELECT p.as_of, p.period, p.period_start, p.period_end,
  (SELECT count(*) FROM trade_reports t WHERE t.trade_date BETWEEN p.period_start AND p.period_end) AS trades,
  (SELECT coalesce(sum(last_qty), 0) FROM trade_reports t WHERE t.trade_date BETWEEN p.period_start AND p.period_end)::BIGINT AS volume
FROM p
"""
