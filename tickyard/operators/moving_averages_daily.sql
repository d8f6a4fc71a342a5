-- Simple moving averages of close over the last 20, 50 and 200 close days.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
)
SELECT symbol, day, close,
  CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20
       THEN avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
  CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 50
       THEN avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
  CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 200
       THEN avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200
FROM c
