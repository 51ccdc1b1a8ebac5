-- New adoptions per agent and month over all sectors (null sectors kept), with running totals.
WITH j AS (
    SELECT f.agent, strftime(timezone('UTC', f.first_use_date), '%Y-%m') AS month
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL
)
SELECT agent, month, count(*)::BIGINT AS new_repos,
       (sum(count(*)) OVER (PARTITION BY agent ORDER BY month))::BIGINT AS cumulative_repos
FROM j GROUP BY agent, month
