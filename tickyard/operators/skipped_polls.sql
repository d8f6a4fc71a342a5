-- Per symbol: polls, polls the price gate drops (quote price missing or zero), last dropped poll time.
WITH polls AS (SELECT DISTINCT seq, symbol, epoch_us(requested_at) // 1000 AS ms FROM api_responses),
q AS (SELECT DISTINCT seq, body FROM api_responses WHERE endpoint = 'quote'),
priced AS (
  SELECT p.seq, p.symbol, p.ms,
         CASE WHEN q.body IS NOT NULL AND json_valid(q.body) AND json_type(CAST(q.body AS JSON)) = 'OBJECT'
                   AND json_type(CAST(q.body AS JSON), '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(q.body->>'c' AS DOUBLE) END AS price
  FROM polls p LEFT JOIN q ON p.seq = q.seq
)
SELECT symbol, count(*) AS polls,
       count(*) FILTER (WHERE price IS NULL OR price = 0) AS skipped,
       max(ms) FILTER (WHERE price IS NULL OR price = 0) AS last_skipped_ms
FROM priced GROUP BY symbol
