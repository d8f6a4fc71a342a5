-- Shares traded between consecutive volume reports of each symbol within a UTC day.
WITH t AS (SELECT DISTINCT seq, symbol, "timestamp", price, volume FROM staged_ticks),
d AS (SELECT *, "timestamp" // 86400000 AS dn,
             CASE WHEN isfinite(volume) THEN volume END AS rep FROM t),
c AS (SELECT *, max(rep) OVER (PARTITION BY symbol, dn ORDER BY "timestamp", seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d),
inc AS (SELECT seq, symbol, "timestamp", DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, price, volume,
               CASE WHEN rep IS NOT NULL THEN greatest(rep - greatest(coalesce(prev, 0), 0), 0) END AS increment FROM c)
SELECT * FROM inc
