"""Independent SQL (DuckDB dialect) for the trade report drop scan.

Lines are rewritten from single to double quotes and must then be one JSON
object; each field keeps its value only when the JSON value has the right
kind (an integer for integer fields, a number for the price, a yyyy-MM-dd
text for the date).
"""

CLASSIFIED_TRADE_LINES_SQL = r"""
WITH n AS (
  SELECT line_id, file_name, line_no, line, regexp_replace(line, '''', '"', 'g') AS js FROM trade_report_lines
), o AS (
  SELECT *,
    CASE WHEN line IS NULL OR trim(line) = '' THEN 'blank'
         WHEN coalesce(json_valid(js), false) AND CASE WHEN json_valid(js) THEN json_type(js::JSON) END = 'OBJECT' THEN 'loaded'
         ELSE 'quarantined' END AS outcome
  FROM n
), j AS (
  SELECT *, CASE WHEN outcome = 'loaded' THEN js::JSON END AS doc FROM o
)
SELECT line_id, file_name, line_no, line, outcome,
  CASE WHEN json_type(doc, '$.TraderId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.TraderId') AS BIGINT) END AS trader_id,
  CASE WHEN json_type(doc, '$.EntityId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.EntityId') AS BIGINT) END AS entity_id,
  CASE WHEN json_type(doc, '$.SecurityID') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(doc, '$.SecurityID') END AS security_id,
  CASE WHEN json_type(doc, '$.LastQty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.LastQty') AS BIGINT) END AS last_qty,
  CASE WHEN json_type(doc, '$.LastPx') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.LastPx') AS DOUBLE) END AS last_px,
  CASE WHEN json_type(doc, '$.TradeDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.TradeDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(json_extract_string(doc, '$.TradeDate') AS DATE) END AS trade_date,
  CASE WHEN json_type(doc, '$.Currency') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(doc, '$.Currency') END AS currency,
  CASE WHEN json_type(doc, '$.CustomerID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.CustomerID') AS BIGINT) END AS customer_id,
  CASE WHEN json_type(doc, '$.Side') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.Side') AS BIGINT) END AS side
FROM j
"""

TRADES_JSON_SCAN_SQL = f"""
SELECT line_id, trader_id, entity_id, security_id, last_qty, last_px, trade_date, currency, customer_id, side
FROM ({CLASSIFIED_TRADE_LINES_SQL}) WHERE outcome = 'loaded'
"""

TRADE_FEED_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'blank') AS blank,
  count(*) FILTER (WHERE outcome = 'loaded') AS loaded,
  count(*) FILTER (WHERE outcome = 'quarantined') AS quarantined,
  count(*) FILTER (WHERE outcome = 'loaded' AND customer_id IS NULL) AS no_customer,
  count(*) FILTER (WHERE outcome = 'loaded' AND trade_date IS NULL) AS bad_date,
  max(line_no)::INTEGER AS max_line_no
FROM ({CLASSIFIED_TRADE_LINES_SQL}) GROUP BY file_name
"""
