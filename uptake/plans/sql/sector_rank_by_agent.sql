-- Adoptions per agent and sector with share and competition rank.
WITH t AS (
    SELECT f.agent, p.predicted_naics AS code, count(*) AS repos
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL GROUP BY ALL
)
SELECT agent, code, repos::BIGINT AS repos, repos / sum(repos) OVER (PARTITION BY agent) AS share,
       (rank() OVER (PARTITION BY agent ORDER BY repos DESC))::INTEGER AS rank
FROM t
