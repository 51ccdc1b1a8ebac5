-- Distinct adopting repositories per agent and over all agents.
WITH a AS (
    SELECT f.agent, f.nwo
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
),
per_agent AS (SELECT agent, count(DISTINCT nwo) AS d, count(*) AS r FROM a GROUP BY agent)
SELECT agent, d::BIGINT AS distinct_repos, d::BIGINT AS summed_repos, r::BIGINT AS adoption_rows FROM per_agent
UNION ALL
SELECT 'ALL', (SELECT count(DISTINCT nwo) FROM a)::BIGINT, (SELECT sum(d) FROM per_agent)::BIGINT,
       (SELECT count(*) FROM a)::BIGINT
