-- Daily OHLCV per symbol and UTC day from counted ticks (finite price above 0).
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT symbol, day,
       arg_min(price, ["timestamp", seq]) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, ["timestamp", seq]) AS close,
       max(CASE WHEN volume IS NOT NULL AND NOT isnan(volume) THEN volume END) AS volume,
       count(DISTINCT seq) AS ticks
FROM t
GROUP BY symbol, day
