-- Five largest gainers and losers per UTC day by close-to-close return.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), r AS (
  SELECT symbol, day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM c
), sided AS (
  SELECT *, CASE WHEN ret > 0 THEN 'gainer' ELSE 'loser' END AS side FROM r WHERE ret IS NOT NULL AND ret <> 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, side
      ORDER BY CASE WHEN side = 'gainer' THEN -ret ELSE ret END, CAST(symbol AS BLOB)) AS position
  FROM sided
)
SELECT day, side, position, symbol, ret FROM ranked WHERE position <= 5
