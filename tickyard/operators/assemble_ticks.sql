-- One wide tick per poll: quote, profile, metric and indicator steps in order; the first step whose
-- answer is missing or not a JSON object (or whose metric key is not an object) loses its fields and all later ones.
WITH polls AS (
  SELECT seq, any_value(symbol) AS symbol, any_value(requested_at) AS requested_at,
         max(CASE WHEN endpoint = 'quote' THEN body END) AS qb, max(CASE WHEN endpoint = 'profile' THEN body END) AS pb,
         max(CASE WHEN endpoint = 'metric' THEN body END) AS mb, max(CASE WHEN endpoint = 'indicator' THEN body END) AS ib
  FROM api_responses GROUP BY seq
), parsed AS (
  SELECT seq, symbol, requested_at,
         CASE WHEN json_valid(qb) THEN CAST(qb AS JSON) END AS q, CASE WHEN json_valid(pb) THEN CAST(pb AS JSON) END AS p,
         CASE WHEN json_valid(mb) THEN CAST(mb AS JSON) END AS m, CASE WHEN json_valid(ib) THEN CAST(ib AS JSON) END AS i
  FROM polls
), steps AS (
  SELECT *, coalesce(json_type(q) = 'OBJECT', false) AS q_ok FROM parsed
), steps2 AS (
  SELECT *, q_ok AND coalesce(json_type(p) = 'OBJECT', false) AS p_ok FROM steps
), steps3 AS (
  SELECT *, p_ok AND coalesce(json_type(m) = 'OBJECT', false)
            AND (json_type(m, '$.metric') IS NULL OR json_type(m, '$.metric') = 'OBJECT') AS m_ok FROM steps2
), steps4 AS (
  SELECT *, m_ok AND coalesce(json_type(i) = 'OBJECT', false) AS i_ok,
         CASE WHEN json_type(i, '$.rsi.value') = 'ARRAY' THEN json_array_length(i, '$.rsi.value') END AS n_rsi
  FROM steps3
)
SELECT seq, symbol, epoch_us(requested_at) // 1000 AS "timestamp",
       CASE WHEN q_ok AND json_type(q, '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(q->>'$.c' AS DOUBLE) END AS price,
       CASE WHEN q_ok AND json_type(q, '$.h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(q->>'$.h' AS DOUBLE) END AS high_52week,
       CASE WHEN q_ok AND json_type(q, '$.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(q->>'$.l' AS DOUBLE) END AS low_52week,
       CASE WHEN q_ok AND json_type(q, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(q->>'$.v' AS DOUBLE) END AS volume,
       CASE WHEN p_ok AND json_type(p, '$.name') = 'VARCHAR' THEN p->>'$.name' END AS name,
       CASE WHEN p_ok AND json_type(p, '$.country') = 'VARCHAR' THEN p->>'$.country' END AS country,
       CASE WHEN p_ok AND json_type(p, '$.exchange') = 'VARCHAR' THEN p->>'$.exchange' END AS exchange,
       CASE WHEN p_ok AND json_type(p, '$.finnhubIndustry') = 'VARCHAR' THEN p->>'$.finnhubIndustry' END AS finnhubIndustry,
       CASE WHEN p_ok AND json_type(p, '$.marketCapitalization') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(p->>'$.marketCapitalization' AS DOUBLE) END AS marketCapitalization,
       CASE WHEN p_ok AND json_type(p, '$.weburl') = 'VARCHAR' THEN p->>'$.weburl' END AS weburl,
       CASE WHEN p_ok AND json_type(p, '$.logo') = 'VARCHAR' THEN p->>'$.logo' END AS logo,
       CASE WHEN m_ok AND json_type(m, '$.metric.peBasicExclExtraTTM') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric.peBasicExclExtraTTM' AS DOUBLE) END AS peRatio,
       CASE WHEN m_ok AND json_type(m, '$.metric.pbAnnual') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric.pbAnnual' AS DOUBLE) END AS pbRatio,
       CASE WHEN m_ok AND json_type(m, '$.metric.dividendYieldIndicatedAnnual') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric.dividendYieldIndicatedAnnual' AS DOUBLE) END AS dividendYield,
       CASE WHEN m_ok AND json_type(m, '$.metric.beta') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric.beta' AS DOUBLE) END AS beta,
       CASE WHEN m_ok AND json_type(m, '$.metric.epsInclExtraItemsTTM') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric.epsInclExtraItemsTTM' AS DOUBLE) END AS eps,
       CASE WHEN m_ok AND json_type(m, '$.metric."totalDebt/totalEquity"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(m->>'$.metric."totalDebt/totalEquity"' AS DOUBLE) END AS debtToEquity,
       CASE WHEN i_ok AND n_rsi > 0 AND json_type(i, '$.rsi.value[' || (n_rsi - 1) || ']') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(i->>('$.rsi.value[' || (n_rsi - 1) || ']') AS DOUBLE) END AS rsi
FROM steps4
