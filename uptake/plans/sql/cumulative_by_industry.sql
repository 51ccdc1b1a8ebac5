-- Zero-filled monthly adoptions per agent and sector with running totals.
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
)
SELECT agent, month, code, new_repos::BIGINT AS new_repos,
       (sum(new_repos) OVER (PARTITION BY agent, code ORDER BY month))::BIGINT AS cumulative_repos
FROM grid
