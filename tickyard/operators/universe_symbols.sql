-- Distinct non-null universe symbols in first-seen file order.
SELECT symbol, min(ord) AS ord, row_number() OVER (ORDER BY min(ord)) AS position
FROM symbol_universe WHERE symbol IS NOT NULL GROUP BY symbol
