-- Symbols whose latest close is within 5% of the computed 52-week high or low.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), b AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close, max(price) AS hi, min(price) AS lo
  FROM t GROUP BY symbol, day
), r AS (
  SELECT symbol, day, close,
         max(hi) OVER w AS high_52w, min(lo) OVER w AS low_52w,
         row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS rn
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY day RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)
)
SELECT symbol, day, close, high_52w, low_52w, close >= 0.95 * high_52w AS near_high, close <= 1.05 * low_52w AS near_low
FROM r WHERE rn = 1 AND (close >= 0.95 * high_52w OR close <= 1.05 * low_52w)
