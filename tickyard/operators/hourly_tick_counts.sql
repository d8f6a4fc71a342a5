-- Valid wide ticks per symbol and UTC event hour, and those that arrived over 10 minutes late.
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
SELECT symbol, make_timestamp((ts - ts % 3600000) * 1000) AS hour, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(arrived_at) // 1000 - ts > 600000) AS late
FROM ticks GROUP BY symbol, ts - ts % 3600000
