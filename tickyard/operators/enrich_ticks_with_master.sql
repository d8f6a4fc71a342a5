-- Every staged tick plus the listing attributes of its exact symbol's lowest-ord master row.
WITH ok AS (
  SELECT exch_ord, CAST(body AS JSON) AS body FROM listing_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), el AS (
  SELECT exch_ord, unnest(json_transform(body, '["JSON"]')) AS e,
         unnest(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS pos
  FROM ok
), master AS (
  SELECT min(exch_ord * 1000000000 + pos) AS ord,
         e->>'symbol' AS symbol, e->>'displaySymbol' AS displaySymbol, e->>'description' AS description,
         e->>'type' AS type, e->>'currency' AS currency, e->>'mic' AS mic
  FROM el WHERE json_type(e) = 'OBJECT'
  GROUP BY ALL
)
, firsts AS (SELECT symbol, min(ord) AS ord FROM master WHERE symbol IS NOT NULL GROUP BY symbol),
dim AS (SELECT m.* FROM master m JOIN firsts f ON m.symbol = f.symbol AND m.ord = f.ord)
SELECT s.*, d.displaySymbol, d.description, d.type, d.currency, d.mic
FROM staged_ticks s LEFT JOIN dim d ON s.symbol = d.symbol
