-- Confidence histogram per agent in ten equal-width bins; 1.0 falls in the last bin.
WITH agents AS (SELECT DISTINCT agent FROM predictions),
bins AS (SELECT agent, unnest(range(1, 11)) AS bin FROM agents),
v AS (
    SELECT agent, least(floor(confidence * 10)::INTEGER + 1, 10) AS g, confidence AS c
    FROM predictions WHERE confidence >= 0 AND confidence <= 1 AND NOT isnan(confidence)
),
b AS (
    SELECT agent, CASE WHEN c < (g - 1) / 10.0 THEN g - 1 WHEN c >= g / 10.0 AND g < 10 THEN g + 1 ELSE g END AS bin
    FROM v
),
n AS (SELECT agent, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT x.agent, x.bin::INTEGER AS bin, (x.bin - 1) / 10.0 AS lower, x.bin / 10.0 AS upper,
       coalesce(n.n, 0)::BIGINT AS n
FROM bins x LEFT JOIN n ON n.agent = x.agent AND n.bin = x.bin
