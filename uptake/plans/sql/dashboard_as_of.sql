-- Headline figures per agent as of its last month.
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
cum AS (
    SELECT agent, month, code,
           sum(new_repos) OVER (PARTITION BY agent, code ORDER BY month) AS cumulative_repos
    FROM grid
),
last AS (SELECT agent, max(month) AS last_month FROM cum GROUP BY agent),
fin AS (
    SELECT c.agent, c.code, c.cumulative_repos FROM cum c JOIN last l ON c.agent = l.agent AND c.month = l.last_month
),
tot AS (
    SELECT agent, sum(cumulative_repos)::BIGINT AS total_repos,
           arg_min(code, (-cumulative_repos, code)) AS top_sector
    FROM fin GROUP BY agent
)
SELECT c.agent, min(c.month) AS first_month, max(c.month) AS last_month,
       count(DISTINCT c.month)::INTEGER AS n_months, count(DISTINCT c.code)::INTEGER AS n_sectors,
       t.total_repos, t.top_sector,
       CASE WHEN t.total_repos < 1000 THEN t.total_repos::VARCHAR
            WHEN t.total_repos < 1000000 THEN CASE WHEN t.total_repos % 250 = 0
                THEN round(t.total_repos::DECIMAL(38, 3) / 1000, 1)::DECIMAL(38, 1)::VARCHAR
                ELSE printf('%.1f', t.total_repos::DOUBLE / 1000) END || 'K'
            ELSE CASE WHEN t.total_repos % 250000 = 0
                THEN round(t.total_repos::DECIMAL(38, 6) / 1000000, 1)::DECIMAL(38, 1)::VARCHAR
                ELSE printf('%.1f', t.total_repos::DOUBLE / 1000000) END || 'M' END AS total_label
FROM cum c JOIN tot t ON t.agent = c.agent
GROUP BY c.agent, t.total_repos, t.top_sector
