"""Independent SQL (DuckDB dialect) for accepted and rejected request lines.

Used by the tests to check the Spark parser independently.  It rewrites a
lenient line into strict JSON (single quotes to double, bare keys quoted),
asks DuckDB whether the result is one JSON object, and takes each field's
last occurrence, since a repeated key keeps its last value.
"""

# Columns: line_id, received_at, line, as_of, rfq_id, security_id, trader_id,
# entity_id, quantity, price, side, customer_id, reason.
CLASSIFIED_REQUEST_LINES_SQL = r"""
WITH distinct_lines AS (
    SELECT DISTINCT line_id, received_at, line FROM rfq_lines
),
normalised AS (
    SELECT *,
        regexp_replace(
            regexp_replace(line, '''', '"', 'g'),
            '([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g') AS js
    FROM distinct_lines
),
tokens AS (
    SELECT *,
        coalesce(line IS NULL OR trim(line) = '' OR NOT coalesce(json_valid(js), false)
                 OR CASE WHEN json_valid(js) THEN json_type(js::JSON) END <> 'OBJECT', true) AS malformed,
        list_last(regexp_extract_all(js, '"id":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_id,
        list_last(regexp_extract_all(js, '"instrumentId":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_instrument,
        list_last(regexp_extract_all(js, '"traderId":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_trader,
        list_last(regexp_extract_all(js, '"entityId":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_entity,
        list_last(regexp_extract_all(js, '"qty":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_qty,
        list_last(regexp_extract_all(js, '"price":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_price,
        list_last(regexp_extract_all(js, '"side":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_side,
        list_last(regexp_extract_all(js, '"customerId":\s*("[^"]*"|[^,}\s]+)', 1)) AS t_customer
    FROM normalised
),
texts AS (
    SELECT *,
        CASE WHEN json_valid('[' || t_id || ']') THEN json_extract_string(('[' || t_id || ']')::JSON, '$[0]') END AS s_id,
        CASE WHEN json_valid('[' || t_instrument || ']') THEN json_extract_string(('[' || t_instrument || ']')::JSON, '$[0]') END AS s_instrument,
        trim(CASE WHEN json_valid('[' || t_trader || ']') THEN json_extract_string(('[' || t_trader || ']')::JSON, '$[0]') END, ' ') AS s_trader,
        trim(CASE WHEN json_valid('[' || t_entity || ']') THEN json_extract_string(('[' || t_entity || ']')::JSON, '$[0]') END, ' ') AS s_entity,
        trim(CASE WHEN json_valid('[' || t_qty || ']') THEN json_extract_string(('[' || t_qty || ']')::JSON, '$[0]') END, ' ') AS s_qty,
        trim(CASE WHEN json_valid('[' || t_price || ']') THEN json_extract_string(('[' || t_price || ']')::JSON, '$[0]') END, ' ') AS s_price,
        CASE WHEN json_valid('[' || t_side || ']') THEN json_extract_string(('[' || t_side || ']')::JSON, '$[0]') END AS s_side,
        trim(CASE WHEN json_valid('[' || t_customer || ']') THEN json_extract_string(('[' || t_customer || ']')::JSON, '$[0]') END, ' ') AS s_customer
    FROM tokens WHERE NOT malformed
    UNION ALL
    SELECT *, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM tokens WHERE malformed
),
typed AS (
    SELECT line_id, received_at, line, malformed,
        CAST(timezone('UTC', received_at) AS DATE) AS as_of,
        s_id AS rfq_id, s_instrument AS security_id,
        CASE WHEN regexp_full_match(s_trader, '[+-]?[0-9]+') THEN TRY_CAST(s_trader AS BIGINT) END AS trader_id,
        CASE WHEN regexp_full_match(s_entity, '[+-]?[0-9]+') THEN TRY_CAST(s_entity AS BIGINT) END AS entity_id,
        CASE WHEN regexp_full_match(s_qty, '[+-]?[0-9]+') THEN TRY_CAST(s_qty AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(s_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s_price AS DOUBLE) END AS price,
        s_side AS side,
        CASE WHEN regexp_full_match(s_customer, '[+-]?[0-9]+') THEN TRY_CAST(s_customer AS BIGINT) END AS customer_id,
        (s_trader IS NULL OR s_entity IS NULL OR s_qty IS NULL OR s_price IS NULL OR s_customer IS NULL) AS missing
    FROM texts
)
SELECT line_id, received_at, line, as_of, rfq_id, security_id, trader_id, entity_id, quantity, price, side, customer_id,
    CASE WHEN malformed THEN 'malformed'
         WHEN missing THEN 'missing_field'
         WHEN trader_id IS NULL OR entity_id IS NULL OR quantity IS NULL OR price IS NULL OR customer_id IS NULL THEN 'bad_number'
    END AS reason
FROM typed
"""

ACCEPTED_REQUESTS_SQL = f"""
SELECT line_id, received_at, as_of, rfq_id, security_id, trader_id, entity_id, quantity, price, side, customer_id
FROM ({CLASSIFIED_REQUEST_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_REQUEST_LINES_SQL = f"""
SELECT line_id, received_at, line, reason
FROM ({CLASSIFIED_REQUEST_LINES_SQL}) WHERE reason IS NOT NULL
"""
