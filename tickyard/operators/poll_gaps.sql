-- Per symbol: polls, first and last poll time, longest gap between consecutive poll times.
WITH p AS (SELECT DISTINCT seq, symbol, epoch_us(requested_at) // 1000 AS ms FROM api_responses),
c AS (SELECT symbol, count(DISTINCT seq) AS polls, min(ms) AS first_ms, max(ms) AS last_ms FROM p GROUP BY symbol),
t AS (SELECT DISTINCT symbol, ms FROM p),
g AS (SELECT symbol, max(ms - prev) AS max_gap_ms
      FROM (SELECT symbol, ms, lag(ms) OVER (PARTITION BY symbol ORDER BY ms) AS prev FROM t) GROUP BY symbol)
SELECT c.symbol, c.polls, c.first_ms, c.last_ms, g.max_gap_ms FROM c LEFT JOIN g USING (symbol)
