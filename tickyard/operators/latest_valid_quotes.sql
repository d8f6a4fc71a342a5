-- Newest valid quote per exact symbol: symbol, timestamp and a non-zero, non-NaN price present.
WITH m AS (
  SELECT DISTINCT msg_id, decode(value) AS t FROM tick_messages WHERE value IS NOT NULL
), v AS (
  SELECT msg_id, CAST(t AS JSON) AS j FROM m WHERE json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT'
), ticks AS (
  SELECT msg_id, j->>'symbol' AS symbol, CAST(j->>'timestamp' AS BIGINT) AS "timestamp",
         CAST(j->>'price' AS DOUBLE) AS price,
         CASE WHEN json_type(j, '$.high_52week') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'high_52week' AS DOUBLE) END AS high_52week,
         CASE WHEN json_type(j, '$.low_52week') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'low_52week' AS DOUBLE) END AS low_52week,
         CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'volume' AS DOUBLE) END AS volume,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'name' END AS name,
         CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j->>'country' END AS country,
         CASE WHEN json_type(j, '$.exchange') = 'VARCHAR' THEN j->>'exchange' END AS exchange,
         CASE WHEN json_type(j, '$.finnhubIndustry') = 'VARCHAR' THEN j->>'finnhubIndustry' END AS finnhubIndustry,
         CASE WHEN json_type(j, '$.marketCapitalization') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'marketCapitalization' AS DOUBLE) END AS marketCapitalization,
         CASE WHEN json_type(j, '$.weburl') = 'VARCHAR' THEN j->>'weburl' END AS weburl,
         CASE WHEN json_type(j, '$.logo') = 'VARCHAR' THEN j->>'logo' END AS logo,
         CASE WHEN json_type(j, '$.peRatio') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'peRatio' AS DOUBLE) END AS peRatio,
         CASE WHEN json_type(j, '$.pbRatio') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'pbRatio' AS DOUBLE) END AS pbRatio,
         CASE WHEN json_type(j, '$.dividendYield') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'dividendYield' AS DOUBLE) END AS dividendYield,
         CASE WHEN json_type(j, '$.beta') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'beta' AS DOUBLE) END AS beta,
         CASE WHEN json_type(j, '$.eps') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'eps' AS DOUBLE) END AS eps,
         CASE WHEN json_type(j, '$.debtToEquity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'debtToEquity' AS DOUBLE) END AS debtToEquity,
         CASE WHEN json_type(j, '$.rsi') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(j->>'rsi' AS DOUBLE) END AS rsi
  FROM v
  WHERE json_type(j, '$.symbol') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(j->>'price' AS DOUBLE))
    AND CAST(j->>'price' AS DOUBLE) <> 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, msg_id DESC) AS rn FROM ticks
)
SELECT symbol, msg_id, "timestamp", price, high_52week, low_52week, volume, name, country, exchange, finnhubIndustry, marketCapitalization, weburl, logo, peRatio, pbRatio, dividendYield, beta, eps, debtToEquity, rsi
FROM ranked WHERE rn = 1
