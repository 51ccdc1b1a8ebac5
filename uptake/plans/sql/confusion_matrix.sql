-- Pairs per agent, labelled sector and predicted sector.
WITH pairs AS (
    SELECT p.agent, p.nwo, p.confidence,
           regexp_replace(p.predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS predicted,
           regexp_replace(v.true_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS actual
    FROM predictions p JOIN verified_labels v ON v.nwo = p.nwo
    WHERE p.predicted_naics IS NOT NULL
)
SELECT agent, actual AS true_naics, predicted AS predicted_naics, count(*)::BIGINT AS n FROM pairs GROUP BY ALL
