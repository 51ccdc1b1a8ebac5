-- The five sectors with the most adoptions per agent, with short labels.
WITH labels(code, label) AS (VALUES
    ('11', 'Agriculture'), ('21', 'Mining'), ('22', 'Utilities'), ('23', 'Construction'),
    ('31-33', 'Manufacturing'), ('42', 'Wholesale Trade'), ('44-45', 'Retail Trade'),
    ('48-49', 'Transportation'), ('51', 'Information'), ('52', 'Finance'), ('53', 'Real Estate'),
    ('54', 'Professional Services'), ('55', 'Management'), ('56', 'Admin Services'),
    ('61', 'Education'), ('62', 'Healthcare'), ('71', 'Entertainment'), ('72', 'Accommodation'),
    ('81', 'Other Services'), ('92', 'Public Admin')),
t AS (
    SELECT f.agent, p.predicted_naics AS code, count(*) AS total
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY agent ORDER BY total DESC, code) AS rank FROM t)
SELECT r.agent, r.rank::INTEGER AS rank, r.code, coalesce(l.label, 'Unknown') AS label, r.total::BIGINT AS total
FROM r LEFT JOIN labels l ON l.code = r.code WHERE r.rank <= 5
