-- Per industry of the latest staged snapshot: symbols, total market cap, median positive P/E.
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS rn FROM staged_ticks
  ) WHERE rn = 1
)
SELECT finnhubIndustry, count(*) AS symbols,
       sum(marketCapitalization) FILTER (WHERE isfinite(marketCapitalization)) AS market_cap,
       median(peRatio) FILTER (WHERE isfinite(peRatio) AND peRatio > 0) AS median_pe
FROM snap GROUP BY finnhubIndustry
