-- Newest staged row per symbol stamped at or before 1760000000000 ms.
SELECT symbol, seq, "timestamp", price, high_52week, low_52week, volume, name, country, exchange, finnhubIndustry,
       marketCapitalization, weburl, logo, peRatio, pbRatio, dividendYield, beta, eps, debtToEquity, rsi
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM staged_ticks WHERE "timestamp" <= 1760000000000
) WHERE rn = 1
