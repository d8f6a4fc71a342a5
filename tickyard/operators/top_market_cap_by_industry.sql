-- Five largest snapshot companies by market capitalisation per industry.
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS rn FROM staged_ticks
  ) WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finnhubIndustry
      ORDER BY marketCapitalization DESC, CAST(symbol AS BLOB)) AS position
  FROM snap WHERE finnhubIndustry IS NOT NULL AND marketCapitalization IS NOT NULL AND NOT isnan(marketCapitalization)
)
SELECT finnhubIndustry, position, symbol, name, marketCapitalization FROM ranked WHERE position <= 5
