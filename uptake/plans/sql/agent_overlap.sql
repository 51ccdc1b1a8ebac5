-- Repositories adopted by both agents of each agent pair.
WITH a AS (
    SELECT DISTINCT f.agent, f.nwo
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
),
agents AS (SELECT agent, count(*) AS total FROM a GROUP BY agent),
pairs AS (
    SELECT x.agent AS agent_a, y.agent AS agent_b, x.total AS ta, y.total AS tb
    FROM agents x JOIN agents y ON x.agent < y.agent
),
shared AS (
    SELECT x.agent AS agent_a, y.agent AS agent_b, count(*) AS n
    FROM a x JOIN a y ON x.nwo = y.nwo AND x.agent < y.agent GROUP BY ALL
)
SELECT p.agent_a, p.agent_b, coalesce(s.n, 0)::BIGINT AS shared_repos,
       (p.ta - coalesce(s.n, 0))::BIGINT AS only_a, (p.tb - coalesce(s.n, 0))::BIGINT AS only_b
FROM pairs p LEFT JOIN shared s ON s.agent_a = p.agent_a AND s.agent_b = p.agent_b
