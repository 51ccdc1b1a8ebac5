-- Valid prediction rows (accepted stripped code, confidence null or in [0, 1]) with stripped codes.
WITH s AS (SELECT *, regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions)
SELECT nwo, agent, t AS predicted_naics, confidence, repo_description, repo_topics
FROM s
WHERE t IN ('11', '21', '22', '23', '31', '32', '33', '31-33', '42', '44', '45', '44-45', '48', '49', '48-49',
            '51', '52', '53', '54', '55', '56', '61', '62', '71', '72', '81', '92')
  AND (confidence IS NULL OR (NOT isnan(confidence) AND confidence BETWEEN 0 AND 1))
