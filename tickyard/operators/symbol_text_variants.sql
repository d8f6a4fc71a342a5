-- Staged symbols not in clean form, with cleaned text, row counts and universe membership.
WITH s AS (SELECT symbol, upper(trim(symbol, ' ')) AS cleaned, count(*) AS rows
           FROM staged_ticks WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, cleaned, rows,
       cleaned IN (SELECT symbol FROM symbol_universe WHERE symbol IS NOT NULL) AS known
FROM s WHERE symbol <> cleaned OR cleaned = ''
