-- The export snapshot cut to the 1,000 most recently updated symbols.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY ("timestamp" IS NULL) DESC, "timestamp" DESC, seq DESC) AS rn
    FROM serving_ticks WHERE symbol IS NOT NULL) WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY ("timestamp" IS NULL) DESC, "timestamp" DESC, CAST(symbol AS BLOB)) AS rank
  FROM snap
)
SELECT symbol, rank, seq, "timestamp", price, high_52week, low_52week, volume, name, country, exchange,
       finnhubIndustry, marketCapitalization, weburl, logo, peRatio, pbRatio, dividendYield, beta, eps,
       debtToEquity, rsi
FROM ranked WHERE rank <= 1000
