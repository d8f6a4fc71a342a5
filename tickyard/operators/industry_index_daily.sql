-- Returns weighted by the market capitalisation known on the day they start from, and their running product.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max({'price': price, 'industry': finnhubIndustry, 'cap': marketCapitalization},
                              ["timestamp", seq]) AS last
  FROM t GROUP BY symbol, day
), s AS (
  SELECT c.day, p.last.industry AS industry, p.last.cap AS cap, c.last.price / p.last.price - 1 AS ret
  FROM c JOIN c p ON p.symbol = c.symbol AND p.day = (SELECT max(day) FROM c o WHERE o.symbol = c.symbol AND o.day < c.day)
), d AS (
  SELECT industry, day, count(*) AS symbols, sum(cap) AS market_cap, sum(cap * ret) / sum(cap) AS ret
  FROM s WHERE industry IS NOT NULL AND isfinite(cap) AND cap > 0 GROUP BY industry, day
)
SELECT industry AS "finnhubIndustry", day, symbols, market_cap, ret,
       100 * product(1 + ret) OVER (PARTITION BY industry ORDER BY day) AS level
FROM d
