-- Per UTC day: staged pairs, pairs already served, pairs to add, and serving rows.
WITH pairs AS (SELECT DISTINCT symbol, "timestamp" FROM staged_ticks),
served AS (SELECT DISTINCT symbol, "timestamp" FROM serving_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (
  SELECT DATE '1970-01-01' + CAST(p."timestamp" // 86400000 AS INTEGER) AS day,
         count(*) AS staged_pairs, count(s.symbol) AS served
  FROM pairs p LEFT JOIN served s ON p.symbol = s.symbol AND p."timestamp" = s."timestamp"
  GROUP BY 1
), sv AS (
  SELECT DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day, count(*) AS serving_rows
  FROM serving_ticks WHERE "timestamp" IS NOT NULL GROUP BY 1
)
SELECT coalesce(p.day, sv.day) AS day, coalesce(staged_pairs, 0) AS staged_pairs, coalesce(served, 0) AS served,
       coalesce(staged_pairs, 0) - coalesce(served, 0) AS to_add, coalesce(serving_rows, 0) AS serving_rows
FROM p FULL OUTER JOIN sv ON p.day = sv.day
