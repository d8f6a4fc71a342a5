-- Sessions of valid wide ticks per symbol, split at gaps over 30 minutes.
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
, o AS (SELECT symbol, ts, msg_id, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, msg_id) AS prev FROM ticks),
f AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END AS s FROM o),
g AS (SELECT *, sum(s) OVER (PARTITION BY symbol ORDER BY ts, msg_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ticks FROM g GROUP BY symbol, sid
