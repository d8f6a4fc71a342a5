-- The 1,000 listed symbols with the largest sum of daily maximum volumes.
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
, dim AS (SELECT symbol, min(ord) AS ord FROM master WHERE symbol IS NOT NULL GROUP BY symbol),
dimrow AS (SELECT m.* FROM master m JOIN dim d ON m.symbol = d.symbol AND m.ord = d.ord),
dv AS (SELECT symbol, "timestamp" // 86400000 AS d,
              max(volume) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS v
       FROM staged_ticks GROUP BY 1, 2),
tr AS (SELECT symbol, sum(v) AS traded FROM dv GROUP BY symbol),
ranked AS (SELECT tr.symbol, tr.traded, dimrow.displaySymbol, dimrow.description, dimrow.type, dimrow.currency,
                  dimrow.mic, row_number() OVER (ORDER BY tr.traded DESC NULLS LAST, CAST(tr.symbol AS BLOB)) AS rank
           FROM tr JOIN dimrow ON tr.symbol = dimrow.symbol)
SELECT rank, symbol, traded, displaySymbol, description, type, currency, mic FROM ranked WHERE rank <= 1000
