-- Highest and lowest counted price per symbol over the trailing 364 days.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), b AS (SELECT symbol, day, max(price) AS hi, min(price) AS lo FROM t GROUP BY symbol, day)
SELECT symbol, day,
       max(hi) OVER w AS high_52w,
       min(lo) OVER w AS low_52w
FROM b
WINDOW w AS (PARTITION BY symbol ORDER BY day RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)
