-- Per endpoint and UTC day: responses by outcome and polls missing the endpoint.
WITH r AS (SELECT DISTINCT * FROM api_responses),
d AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(requested_at) // 86400000000 AS INTEGER) AS day FROM r),
c AS (SELECT *, CASE WHEN status IS NULL OR body IS NULL THEN 'transport_error'
                     WHEN status = 429 THEN 'rate_limited'
                     WHEN status >= 500 THEN 'server_error'
                     WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 'ok'
                     ELSE 'other' END AS cls FROM d),
polls AS (SELECT day, count(DISTINCT seq) AS polls FROM d GROUP BY day),
e AS (SELECT unnest(['quote', 'profile', 'metric', 'indicator']) AS endpoint),
grid AS (SELECT endpoint, day, polls FROM polls CROSS JOIN e),
agg AS (SELECT endpoint, day, count(*) AS responses,
               count(*) FILTER (WHERE cls = 'ok') AS ok, count(*) FILTER (WHERE cls = 'rate_limited') AS rate_limited,
               count(*) FILTER (WHERE cls = 'server_error') AS server_error,
               count(*) FILTER (WHERE cls = 'transport_error') AS transport_error,
               count(*) FILTER (WHERE cls = 'other') AS other, count(DISTINCT seq) AS with_endpoint
        FROM c GROUP BY endpoint, day)
SELECT g.endpoint, g.day, coalesce(responses, 0) AS responses, coalesce(ok, 0) AS ok,
       coalesce(rate_limited, 0) AS rate_limited, coalesce(server_error, 0) AS server_error,
       coalesce(transport_error, 0) AS transport_error, coalesce(other, 0) AS other,
       g.polls - coalesce(with_endpoint, 0) AS missing
FROM grid g LEFT JOIN agg a ON g.endpoint = a.endpoint AND g.day = a.day
