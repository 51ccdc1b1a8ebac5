-- Top ten sector series plus 'Other' per agent and month, with legend labels.
WITH adoptions AS (
    SELECT f.agent, strftime(timezone('UTC', f.first_use_date), '%Y-%m') AS month, p.predicted_naics AS code
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
),
months AS (SELECT DISTINCT agent, month FROM adoptions),
codes AS (SELECT DISTINCT agent, code FROM adoptions),
cells AS (SELECT agent, month, code, count(*) AS n FROM adoptions GROUP BY ALL),
grid AS (
    SELECT m.agent, m.month, c.code, coalesce(x.n, 0) AS new_repos
    FROM months m JOIN codes c ON m.agent = c.agent
    LEFT JOIN cells x ON x.agent = m.agent AND x.month = m.month AND x.code = c.code
),
labels(code, label) AS (VALUES
    ('11', 'Agriculture'), ('21', 'Mining'), ('22', 'Utilities'), ('23', 'Construction'),
    ('31-33', 'Manufacturing'), ('42', 'Wholesale Trade'), ('44-45', 'Retail Trade'),
    ('48-49', 'Transportation'), ('51', 'Information'), ('52', 'Finance'), ('53', 'Real Estate'),
    ('54', 'Professional Services'), ('55', 'Management'), ('56', 'Admin Services'),
    ('61', 'Education'), ('62', 'Healthcare'), ('71', 'Entertainment'), ('72', 'Accommodation'),
    ('81', 'Other Services'), ('92', 'Public Admin')),
totals AS (
    SELECT agent, code, row_number() OVER (PARTITION BY agent ORDER BY sum(new_repos) DESC, code) AS r
    FROM grid GROUP BY agent, code
),
s AS (
    SELECT g.agent, g.month, CASE WHEN t.r <= 10 THEN g.code ELSE 'Other' END AS series,
           CASE WHEN t.r <= 10 THEN t.r ELSE 11 END AS rank, g.new_repos
    FROM grid g JOIN totals t ON t.agent = g.agent AND t.code = g.code
)
SELECT s.agent, s.month, s.series,
       CASE WHEN s.series = 'Other' THEN 'Other' ELSE s.series || ': ' || coalesce(l.label, s.series) END AS label,
       min(s.rank)::INTEGER AS rank, sum(s.new_repos)::BIGINT AS new_repos
FROM s LEFT JOIN labels l ON l.code = s.series
GROUP BY s.agent, s.month, s.series, l.label
