-- Serving rows kept as they are, plus the highest-seq staged row of every pair serving lacks.
WITH best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY seq DESC) AS rn FROM staged_ticks
  ) WHERE rn = 1
)
SELECT * FROM serving_ticks
UNION ALL
SELECT b.* FROM best b
WHERE NOT EXISTS (SELECT 1 FROM serving_ticks s WHERE s.symbol = b.symbol AND s."timestamp" = b."timestamp")
