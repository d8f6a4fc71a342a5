-- Symbols closing up, down and unchanged per UTC day.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), r AS (
  SELECT day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM c
)
SELECT day, count(*) FILTER (WHERE ret > 0) AS advancers, count(*) FILTER (WHERE ret < 0) AS decliners,
       count(*) FILTER (WHERE ret = 0) AS unchanged
FROM r WHERE ret IS NOT NULL GROUP BY day
