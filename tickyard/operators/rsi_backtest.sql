-- Buy at the first close with an RSI under 30 while not held; sell at the next close with an RSI over 70.
WITH RECURSIVE r AS (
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
), buys AS (
  SELECT symbol, min(day) AS buy_day FROM r WHERE rsi < 30 - 1e-9 GROUP BY symbol
), trades AS (
  SELECT symbol, buy_day,
         (SELECT min(day) FROM r WHERE r.symbol = b.symbol AND day > buy_day AND rsi > 70 + 1e-9) AS sell_day
  FROM buys b
  UNION ALL
  SELECT symbol, buy_day,
         (SELECT min(day) FROM r WHERE r.symbol = n.symbol AND day > buy_day AND rsi > 70 + 1e-9) AS sell_day
  FROM (SELECT t.symbol, (SELECT min(day) FROM r WHERE r.symbol = t.symbol AND day > t.sell_day
                                                   AND rsi < 30 - 1e-9) AS buy_day
        FROM trades t WHERE sell_day IS NOT NULL) n
  WHERE buy_day IS NOT NULL
)
SELECT t.symbol, buy_day, b.close AS buy_price, sell_day, s.close AS sell_price, s.close / b.close - 1 AS ret
FROM trades t
JOIN r b ON b.symbol = t.symbol AND b.day = buy_day
LEFT JOIN r s ON s.symbol = t.symbol AND s.day = sell_day
