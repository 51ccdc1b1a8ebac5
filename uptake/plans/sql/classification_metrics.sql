-- Precision, recall and F1 per agent and sector against hand-checked labels.
WITH pairs AS (
    SELECT p.agent, p.nwo, p.confidence,
           regexp_replace(p.predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS predicted,
           regexp_replace(v.true_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS actual
    FROM predictions p JOIN verified_labels v ON v.nwo = p.nwo
    WHERE p.predicted_naics IS NOT NULL
),
codes AS (SELECT agent, predicted AS code FROM pairs UNION SELECT agent, actual FROM pairs),
m AS (
    SELECT c.agent, c.code,
           (SELECT count(*) FROM pairs q WHERE q.agent = c.agent AND q.predicted = c.code AND q.actual = c.code) AS tp,
           (SELECT count(*) FROM pairs q WHERE q.agent = c.agent AND q.predicted = c.code) AS predicted,
           (SELECT count(*) FROM pairs q WHERE q.agent = c.agent AND q.actual = c.code) AS actual
    FROM codes c
),
f AS (
    SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
              CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS recall
    FROM m
),
g AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM f)
SELECT agent, code, tp::BIGINT AS tp, predicted::BIGINT AS predicted, actual::BIGINT AS actual, precision, recall, f1
FROM g
