-- Close-to-close return between consecutive close days per symbol.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), s AS (
  SELECT symbol, day, close,
         lag(day) OVER (PARTITION BY symbol ORDER BY day) AS prev_day,
         lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close
  FROM c
)
SELECT symbol, day, prev_day, close, close / prev_close - 1 AS ret FROM s WHERE prev_day IS NOT NULL
