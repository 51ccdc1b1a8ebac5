-- Days from repository creation to earliest first use, per agent.
WITH latest AS (
    SELECT nwo, created_at FROM repositories
    QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY collected_at DESC) = 1
),
fu AS (SELECT agent, nwo, min(first_use_date) AS d FROM first_use WHERE nwo IS NOT NULL GROUP BY agent, nwo),
lag AS (
    SELECT fu.agent, (epoch_us(fu.d) - epoch_us(l.created_at)) / 86400e6 AS lag_days
    FROM fu JOIN latest l ON l.nwo = fu.nwo WHERE fu.d IS NOT NULL
)
SELECT agent, count(*)::BIGINT AS repos, avg(lag_days) AS mean_days, quantile_cont(lag_days, 0.5) AS median_days,
       count(*) FILTER (WHERE lag_days <= 30) / count(*) AS share_within_30_days
FROM lag GROUP BY agent
