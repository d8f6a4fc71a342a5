-- Sample standard deviation of the last 30 daily log returns; null below 30.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), r AS (
  SELECT symbol, day, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY day)) AS r FROM c
), rr AS (SELECT * FROM r WHERE r IS NOT NULL)
SELECT symbol, day, r,
  CASE WHEN count(r) OVER w >= 30 THEN stddev_samp(r) OVER w END AS vol_30
FROM rr WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
