-- Beta of daily returns against the equal-weight market return, beside the feed's latest beta.
WITH t AS (
  SELECT *, DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day
  FROM staged_ticks WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), c AS (
  SELECT symbol, day, arg_max(price, ["timestamp", seq]) AS close FROM t GROUP BY symbol, day
), r AS (
  SELECT symbol, day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM c
), rr AS (SELECT * FROM r WHERE ret IS NOT NULL),
m AS (SELECT day, avg(ret) AS mkt FROM rr GROUP BY day),
s AS (
  SELECT symbol, count(*) AS days, covar_samp(ret, mkt) AS cov, var_samp(mkt) AS var
  FROM rr JOIN m USING (day) GROUP BY symbol HAVING count(*) >= 30
), feed AS (
  SELECT symbol, beta AS feed_beta FROM (
    SELECT symbol, beta, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS rn
    FROM staged_ticks) WHERE rn = 1
)
SELECT s.symbol, s.days, CASE WHEN s.var = 0 THEN NULL ELSE s.cov / s.var END AS beta_est, feed.feed_beta
FROM s LEFT JOIN feed USING (symbol)
