-- Mean confidence and observed accuracy per confidence bin, all agents pooled.
WITH pairs AS (
    SELECT p.agent, p.nwo, p.confidence,
           regexp_replace(p.predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS predicted,
           regexp_replace(v.true_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS actual
    FROM predictions p JOIN verified_labels v ON v.nwo = p.nwo
    WHERE p.predicted_naics IS NOT NULL
),
v AS (
    SELECT *, least(floor(confidence * 10)::INTEGER + 1, 10) AS g FROM pairs
    WHERE confidence >= 0 AND confidence <= 1 AND NOT isnan(confidence)
),
b AS (
    SELECT *, CASE WHEN confidence < (g - 1) / 10.0 THEN g - 1
                   WHEN confidence >= g / 10.0 AND g < 10 THEN g + 1 ELSE g END AS bin
    FROM v
)
SELECT bin::INTEGER AS bin, count(*)::BIGINT AS n, avg(confidence) AS mean_confidence,
       avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM b GROUP BY bin
