-- Universe rows with an issue: null symbol, repeated symbol, or not in the master.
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
, firsts AS (SELECT symbol, min(ord) AS first FROM symbol_universe WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT * FROM (
  SELECT u.ord, u.symbol,
    CASE WHEN u.symbol IS NULL THEN 'null_symbol'
         WHEN u.ord > f.first THEN 'repeated'
         WHEN u.symbol NOT IN (SELECT symbol FROM master WHERE symbol IS NOT NULL) THEN 'not_listed' END AS issue
  FROM symbol_universe u LEFT JOIN firsts f ON u.symbol = f.symbol
) WHERE issue IS NOT NULL
