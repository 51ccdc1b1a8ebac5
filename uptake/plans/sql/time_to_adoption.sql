-- Every repository's clock for every agent, from its creation or the agent's launch to its first use or the period's end.
WITH r AS (SELECT nwo, arg_max(created_at, collected_at) AS created FROM repositories GROUP BY nwo),
u AS (SELECT agent, nwo, min(first_use_date) AS used FROM first_use
      WHERE first_use_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND first_use_date < TIMESTAMPTZ '2026-03-01 00:00:00+00'
      GROUP BY agent, nwo),
l AS (SELECT agent, min(used) AS launch FROM u GROUP BY agent),
c AS (SELECT l.agent, r.nwo, greatest(created, launch) AS since, used FROM r CROSS JOIN l
      LEFT JOIN u ON u.agent = l.agent AND u.nwo = r.nwo
      WHERE greatest(created, launch) < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
d AS (SELECT agent, used IS NOT NULL AS adopts, greatest(0, floor((epoch_us(coalesce(used, TIMESTAMPTZ '2026-03-01 00:00:00+00'))
             - epoch_us(since)) / 86400000000))::INTEGER AS days FROM c),
s AS (SELECT agent, days, count(*) AS n, count(*) FILTER (adopts) AS adopted FROM d GROUP BY agent, days),
k AS (SELECT agent, days, sum(n) OVER (PARTITION BY agent ORDER BY days DESC)::BIGINT AS at_risk, adopted FROM s)
SELECT agent, days, at_risk, adopted, 1 - product(1 - adopted / at_risk) OVER (PARTITION BY agent ORDER BY days) AS adopted_share
FROM k WHERE adopted > 0
