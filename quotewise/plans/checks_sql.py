"""Independent SQL (DuckDB dialect) for the data-quality checks and the
static-list scans."""

from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL

KEPT_INSTRUMENTS_SQL = """
SELECT isin, CASE WHEN regexp_full_match(ref_price, '[0-9]+([.][0-9]*)?') THEN TRY_CAST(ref_price AS DOUBLE) END AS price
FROM instruments WHERE regexp_matches(ref_price, '^[0-9]')
"""

COUNTERPARTY_PAIRS_SQL = "SELECT trader_id, legal_entity_id AS entity_id FROM counterparties"

TRADE_REPORT_VALIDATE_SQL = """
WITH f AS (
  SELECT trade_report_id, 'missing_field' AS reason FROM trade_reports
  WHERE trader_id IS NULL OR entity_id IS NULL OR security_id IS NULL OR last_qty IS NULL OR last_px IS NULL
     OR trade_date IS NULL OR currency IS NULL OR customer_id IS NULL OR side IS NULL
  UNION ALL
  SELECT trade_report_id, 'bad_side' FROM trade_reports WHERE side IS NOT NULL AND side NOT IN (1, 2)
)
SELECT trade_report_id, reason, count(*) AS rows FROM f GROUP BY 1, 2
"""

SUCCESSFUL_SUBSET_CHECK_SQL = """
SELECT trade_report_id, count(*) AS rows FROM successful_trade_reports s
WHERE NOT EXISTS (SELECT 1 FROM trade_reports t WHERE t.trade_report_id = s.trade_report_id)
GROUP BY 1
"""

TRADE_COUNTERPARTY_CHECK_SQL = """
WITH c AS (
  SELECT trade_report_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = t.trader_id) THEN 'unknown_trader'
         WHEN NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = t.trader_id
                          AND c.legal_entity_id = t.entity_id) THEN 'entity_mismatch' END AS reason
  FROM trade_reports t
)
SELECT trade_report_id, reason, count(*) AS rows FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

TRADE_INSTRUMENT_CHECK_SQL = f"""
SELECT security_id, count(*) AS trades, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM trade_reports t
WHERE security_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({KEPT_INSTRUMENTS_SQL}) k WHERE k.isin = t.security_id)
GROUP BY 1
"""

TRADE_PRICE_BAND_CHECK_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM trade_reports WHERE last_px IS NOT NULL),
k AS (SELECT isin, price FROM ({KEPT_INSTRUMENTS_SQL}) WHERE price IS NOT NULL),
d AS (
  SELECT t.rid, any_value(t.trade_report_id) AS trade_report_id, any_value(t.transact_time) AS transact_time,
    any_value(t.security_id) AS security_id, any_value(t.last_px) AS last_px,
    min(abs(t.last_px - k.price)) AS deviation,
    arg_min(k.price, (abs(t.last_px - k.price), k.price)) AS ref_price
  FROM t JOIN k ON k.isin = t.security_id GROUP BY t.rid
)
SELECT trade_report_id, transact_time, security_id, last_px, ref_price, deviation FROM d WHERE deviation > 0.501
"""

TRADE_REPEAT_REPORT_SQL = """
WITH v AS (
  SELECT trade_report_id, previously_reported, count(*) AS n FROM trade_reports
  GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT trade_report_id, sum(n)::BIGINT AS copies, sum(CASE WHEN previously_reported = 'Y' THEN n ELSE 0 END)::BIGINT AS resends,
  count(*) AS versions
FROM v GROUP BY 1 HAVING sum(n) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "trade_report_id, trader_id, entity_id, msg_type, previously_reported, security_id, security_id_source, "
    "last_qty, last_px, trade_date, transact_time, no_sides, side, order_id, currency, customer_id",
)

COUNTERPARTY_CONFLICTS_SQL = """
SELECT trader_id, count(*) AS listings, count(DISTINCT legal_entity_id) AS entities,
  count(DISTINCT trim(trader_name)) AS names
FROM counterparties GROUP BY 1 HAVING count(*) >= 2
"""

INSTRUMENT_DUPLICATE_LISTINGS_SQL = f"""
SELECT isin, count(*) AS listings, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM ({KEPT_INSTRUMENTS_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""

RFQ_COUNTERPARTY_CHECK_SQL = f"""
WITH r AS ({ACCEPTED_REQUESTS_SQL}),
c AS (
  SELECT line_id, trader_id, entity_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = r.trader_id) THEN 'unknown_trader'
         WHEN NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.trader_id = r.trader_id
                          AND c.legal_entity_id = r.entity_id) THEN 'entity_mismatch' END AS reason
  FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

RFQ_UNKNOWN_INSTRUMENTS_SQL = f"""
WITH r AS ({ACCEPTED_REQUESTS_SQL})
SELECT line_id, security_id,
  CASE WHEN security_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM r
WHERE security_id IS NULL OR NOT EXISTS (SELECT 1 FROM ({KEPT_INSTRUMENTS_SQL}) k WHERE k.isin = r.security_id)
"""

TRADE_REPORT_VERSIONS_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_report_id ORDER BY transact_time DESC NULLS LAST, previously_reported DESC NULLS LAST,
    trader_id DESC NULLS LAST, entity_id DESC NULLS LAST, msg_type DESC NULLS LAST, security_id DESC NULLS LAST, security_id_source DESC NULLS LAST,
    last_qty DESC NULLS LAST, last_px DESC NULLS LAST, trade_date DESC NULLS LAST, no_sides DESC NULLS LAST, side DESC NULLS LAST,
    order_id DESC NULLS LAST, currency DESC NULLS LAST, customer_id DESC NULLS LAST) AS place
  FROM trade_reports
) WHERE place = 1
"""
