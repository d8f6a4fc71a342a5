-- Calendar-complete closes per symbol from its first close day to the last close day overall.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), cal AS (
  SELECT symbol, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM c), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c GROUP BY symbol
), j AS (SELECT cal.symbol, cal.day, c.close FROM cal LEFT JOIN c USING (symbol, day))
SELECT symbol, day,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       close IS NULL AS filled
FROM j
