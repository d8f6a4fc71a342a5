-- Serving rows with a symbol in export order: null timestamps first, newest first, then seq.
SELECT row_number() OVER (ORDER BY ("timestamp" IS NULL) DESC, "timestamp" DESC, seq DESC) AS position, *
FROM serving_ticks WHERE symbol IS NOT NULL
