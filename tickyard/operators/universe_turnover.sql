-- Symbols in the 1,000 most traded of only one of two months.
WITH traded AS (
  SELECT month_end, symbol, sum(shares) AS traded FROM exchange_volumes
  WHERE symbol IS NOT NULL AND shares IS NOT NULL GROUP BY month_end, symbol
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY traded DESC, symbol) AS position FROM traded
), a AS (
  SELECT * FROM ranked WHERE month_end = (SELECT max(month_end) FROM exchange_volumes WHERE month_end <= DATE '2025-06-30')
), b AS (
  SELECT * FROM ranked WHERE month_end = (SELECT max(month_end) FROM exchange_volumes WHERE month_end <= DATE '2025-12-31')
)
SELECT symbol, CASE WHEN b.position <= 1000 THEN 'entered' ELSE 'left' END AS change,
       a.position AS from_rank, b.position AS to_rank
FROM a FULL JOIN b USING (symbol)
WHERE coalesce(a.position <= 1000, FALSE) <> coalesce(b.position <= 1000, FALSE)
