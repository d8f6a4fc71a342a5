-- Ticks whose price moved over 10% from the symbol's previous tick in event-time order.
WITH m AS (
  SELECT DISTINCT msg_id, arrived_at, decode(value) AS t FROM tick_messages WHERE value IS NOT NULL
), v AS (
  SELECT msg_id, arrived_at, CAST(t AS JSON) AS j FROM m WHERE json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT'
), ticks AS (
  SELECT msg_id, arrived_at, j->>'symbol' AS symbol, CAST(j->>'timestamp' AS BIGINT) AS ts,
         CAST(j->>'price' AS DOUBLE) AS price
  FROM v
  WHERE json_type(j, '$.symbol') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(j->>'price' AS DOUBLE))
)
, f AS (SELECT * FROM ticks WHERE isfinite(price) AND price > 0),
o AS (SELECT msg_id, symbol, ts, price, lag(price) OVER (PARTITION BY symbol ORDER BY ts, msg_id) AS prev_price FROM f)
SELECT msg_id, symbol, ts AS "timestamp", prev_price, price, price / prev_price - 1 AS change
FROM o WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) > 0.10
