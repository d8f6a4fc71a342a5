-- Per universe symbol: exact ticks, case/blank variant ticks, last exact tick.
WITH u AS (SELECT DISTINCT symbol FROM symbol_universe WHERE symbol IS NOT NULL)
SELECT u.symbol,
  (SELECT count(*) FROM staged_ticks s WHERE s.symbol = u.symbol) AS ticks,
  (SELECT count(*) FROM staged_ticks s WHERE s.symbol <> u.symbol AND upper(trim(s.symbol, ' ')) = u.symbol) AS variant_ticks,
  (SELECT max("timestamp") FROM staged_ticks s WHERE s.symbol = u.symbol) AS last_ms
FROM u
