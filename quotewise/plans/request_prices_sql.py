"""Independent SQL (DuckDB dialect) for the prices around a request."""

from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL

LAST_TRADE_SQL = f"""
WITH t AS (
  SELECT security_id, trade_report_id, last_px, timezone('UTC', try_strptime(transact_time, '%Y%m%d-%H:%M:%S')) AS traded_at
  FROM trade_reports WHERE last_px IS NOT NULL AND NOT isnan(last_px) AND previously_reported IS DISTINCT FROM 'Y'
), ranked AS (
  SELECT r.line_id, t.trade_report_id, t.last_px, t.traded_at,
    row_number() OVER (PARTITION BY r.line_id ORDER BY t.traded_at DESC NULLS LAST, t.trade_report_id DESC, t.last_px DESC) AS place
  FROM ({ACCEPTED_REQUESTS_SQL}) r LEFT JOIN t ON t.security_id = r.security_id AND t.traded_at <= r.received_at
)
SELECT line_id, trade_report_id, last_px, traded_at FROM ranked WHERE place = 1
"""

_FIRST_DAYS = {"week": "r.as_of - 6", "ytd": "date_trunc('year', r.as_of)", "year": "CAST(r.as_of - INTERVAL 12 MONTH AS DATE) + 1"}
_PRICES = ", ".join(
    f"{function}(t.last_px) FILTER (WHERE t.trade_date >= {first}) AS {name}_{suffix}"
    for suffix, first in _FIRST_DAYS.items()
    for name, function in (("median", "median"), ("low", "min"), ("high", "max"))
)

PRICE_CONTEXT_SQL = f"""
SELECT r.line_id, {_PRICES}
FROM ({ACCEPTED_REQUESTS_SQL}) r
LEFT JOIN (SELECT * FROM trade_reports WHERE NOT isnan(last_px)) t ON t.security_id = r.security_id AND t.trade_date <= r.as_of
GROUP BY r.line_id
"""
