-- New adoptions per agent, sector and calendar month with first and second differences.
WITH adoptions AS (
    SELECT f.agent, date_trunc('month', timezone('UTC', f.first_use_date))::DATE AS m, p.predicted_naics AS code
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
),
span AS (SELECT agent, min(m) AS lo, max(m) AS hi FROM adoptions GROUP BY agent),
cal AS (SELECT agent, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM span),
codes AS (SELECT DISTINCT agent, code FROM adoptions),
cells AS (SELECT agent, m, code, count(*) AS n FROM adoptions GROUP BY ALL),
grid AS (
    SELECT c.agent, c.m, k.code, coalesce(x.n, 0) AS new_repos
    FROM cal c JOIN codes k ON k.agent = c.agent
    LEFT JOIN cells x ON x.agent = c.agent AND x.m = c.m AND x.code = k.code
),
d AS (
    SELECT *, new_repos - lag(new_repos) OVER (PARTITION BY agent, code ORDER BY m) AS change FROM grid
)
SELECT agent, strftime(m, '%Y-%m') AS month, code, new_repos::BIGINT AS new_repos, change::BIGINT AS change,
       (change - lag(change) OVER (PARTITION BY agent, code ORDER BY m))::BIGINT AS acceleration
FROM d
