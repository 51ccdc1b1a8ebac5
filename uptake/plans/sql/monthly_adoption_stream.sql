-- Adoptions per agent, UTC month and sector with at least one adoption.
SELECT f.agent, strftime(timezone('UTC', f.first_use_date), '%Y-%m') AS month, p.predicted_naics AS code,
       count(*)::BIGINT AS new_repos
FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
GROUP BY ALL
