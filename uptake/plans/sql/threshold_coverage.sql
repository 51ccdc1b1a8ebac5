-- Coverage and accuracy of pairs above each confidence threshold, per agent.
WITH pairs AS (
    SELECT p.agent, p.nwo, p.confidence,
           regexp_replace(p.predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS predicted,
           regexp_replace(v.true_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS actual
    FROM predictions p JOIN verified_labels v ON v.nwo = p.nwo
    WHERE p.predicted_naics IS NOT NULL
),
fin AS (SELECT * FROM pairs WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND isfinite(confidence)),
t(threshold) AS (VALUES (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE))
SELECT f.agent, t.threshold, count(*) FILTER (WHERE f.confidence > t.threshold)::BIGINT AS kept,
       count(*) FILTER (WHERE f.confidence > t.threshold) / count(*) AS coverage,
       CASE WHEN count(*) FILTER (WHERE f.confidence > t.threshold) > 0 THEN
           count(*) FILTER (WHERE f.confidence > t.threshold AND f.predicted = f.actual)
           / count(*) FILTER (WHERE f.confidence > t.threshold) END AS accuracy
FROM fin f, t GROUP BY f.agent, t.threshold
