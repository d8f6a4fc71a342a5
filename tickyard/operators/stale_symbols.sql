-- Universe symbols whose newest serving tick is over a day older than the newest tick overall.
WITH ref AS (SELECT max("timestamp") AS ref FROM serving_ticks),
last AS (SELECT symbol, max("timestamp") AS last_ms FROM serving_ticks GROUP BY symbol),
u AS (SELECT DISTINCT symbol FROM symbol_universe WHERE symbol IS NOT NULL)
SELECT u.symbol, last.last_ms, ref.ref - last.last_ms AS age_ms
FROM u LEFT JOIN last ON u.symbol = last.symbol CROSS JOIN ref
WHERE last.last_ms IS NULL OR ref.ref - last.last_ms > 86400000
