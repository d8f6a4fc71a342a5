-- Valid wide ticks stamped over 10 minutes before the newest time received with a lower landing id.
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
, s AS (SELECT msg_id, symbol, ts,
               max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ticks)
SELECT msg_id, symbol, ts AS "timestamp", seen AS max_seen_ms, seen - ts AS lateness_ms
FROM s WHERE ts < seen - 600000
