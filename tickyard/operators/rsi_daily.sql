-- 14-change RSI from simple sums of gains and losses; null before 14 changes.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), ch AS (
  SELECT symbol, day, close,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY day) AS change,
         row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS n_changes
  FROM c
), s AS (
  SELECT *, sum(greatest(change, 0)) OVER w AS gains, sum(greatest(-change, 0)) OVER w AS losses
  FROM ch WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, day, close,
       CASE WHEN n_changes < 14 THEN NULL
            WHEN gains + losses = 0 THEN 50.0
            ELSE 100.0 * gains / (gains + losses) END AS rsi
FROM s
