-- One staged row per exact (symbol, timestamp): the highest seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY seq DESC) AS rn FROM staged_ticks
) WHERE rn = 1
