"""Independent SQL (DuckDB dialect) for the request history, the published
metadata JSON, replays and the streaming counts."""

from quotewise.plans.enrich_sql import ENRICHED_REQUESTS_SQL, enriched_requests_from_parsed_sql
from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL, CLASSIFIED_REQUEST_LINES_SQL

RFQ_HISTORY_SQL = "SELECT DISTINCT line_id, received_at, line AS raw FROM rfq_lines"

RFQ_HISTORY_SEARCH_SQL = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, line_id)::INTEGER AS n,
  line_id, line AS raw
FROM ({CLASSIFIED_REQUEST_LINES_SQL}) WHERE reason IS NULL
"""

_REPLAYED_REQUESTS_SQL = f"""
WITH numbered AS ({RFQ_HISTORY_SEARCH_SQL}),
accepted AS ({ACCEPTED_REQUESTS_SQL})
SELECT c.command_id, a.line_id, c.issued_at AS received_at, CAST(timezone('UTC', c.issued_at) AS DATE) AS as_of,
  a.rfq_id, a.security_id, a.trader_id, a.entity_id, a.quantity, a.price, a.side, a.customer_id
FROM replay_commands c
JOIN numbered h ON h.customer_id = c.customer_id AND h.n = c.position
JOIN accepted a ON a.line_id = h.line_id
"""

RFQ_HISTORY_REPLAY_SQL = (
    f"WITH requests AS ({_REPLAYED_REQUESTS_SQL}) "
    f"SELECT * FROM ({enriched_requests_from_parsed_sql('command_id, line_id')})"
)

METADATA_JSON_SQL = f"""
SELECT line_id, json_object(
  'id', rfq_id, 'instrumentId', security_id, 'traderId', trader_id, 'entityId', entity_id,
  'qty', quantity, 'price', price, 'side', side, 'customerId', customer_id, 'asOf', strftime(as_of, '%Y-%m-%d'),
  'tradesWithEntityToday', entity_trades_today, 'tradesWithEntityPastWeek', entity_trades_week,
  'tradesWithEntityPastYear', entity_trades_year, 'volumeTradedYearToDate', entity_volume_ytd,
  'volumeTradedPastYearForThisEntity', security_volume_year, 'volumeTradedPastMonthForThisEntity', security_volume_month,
  'volumeTradedPastWeekForThisEntity', security_volume_week, 'overallVolumeTradedPastYear', overall_volume_year,
  'overallVolumeTradedPastMonth', overall_volume_month, 'overallVolumeTradedPastWeek', overall_volume_week,
  'AverageTradedPriceLastWeek', vwap_week,
  'tradeBiasPastMonth', CASE bias_month_status WHEN 'no_trades' THEN '-1'::JSON
      WHEN 'buy_only' THEN to_json('No Selling. Only buying.') ELSE to_json(bias_month) END,
  'tradeBiasPastWeek', CASE bias_week_status WHEN 'no_trades' THEN '-1'::JSON
      WHEN 'buy_only' THEN to_json('No Selling. Only buying.') ELSE to_json(bias_week) END,
  'userTradePercentage', success_pct, 'customerTradePercentage', customer_success_pct,
  'liquidityTrades', liquidity_trades, 'isLiquid', is_liquid)::VARCHAR AS json
FROM ({ENRICHED_REQUESTS_SQL})
"""

RFQ_STREAM_REJECT_COUNTS_SQL = f"""
SELECT as_of, reason, count(*) AS lines FROM ({CLASSIFIED_REQUEST_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

RFQ_HOURLY_SECURITY_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', received_at)) AS window_start, security_id, count(*) AS requests,
  count(*) FILTER (WHERE side = 'B') AS buys, count(*) FILTER (WHERE side = 'S') AS sells
FROM ({ACCEPTED_REQUESTS_SQL}) WHERE security_id IS NOT NULL GROUP BY 1, 2
"""
