-- Adoptions per agent and sector, as predicted and as shared out by the checked predictions' labels.
WITH s AS (SELECT nwo, agent,
                  regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions),
n AS (SELECT *, CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS c FROM s),
p AS (SELECT nwo, agent,
             CASE WHEN c IN ('31', '32', '33') THEN '31-33' WHEN c IN ('44', '45') THEN '44-45'
                  WHEN c IN ('48', '49') THEN '48-49'
                  WHEN c IN ('11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55',
                             '56', '61', '62', '71', '72', '81', '92') THEN c END AS sector FROM n),
pairs AS (SELECT p.sector, v.true_naics AS actual, count(*) AS n
          FROM p JOIN verified_labels v ON v.nwo = p.nwo
          WHERE p.sector IS NOT NULL AND v.label_set = 'calibration' GROUP BY ALL),
shares AS (SELECT sector, actual, n / sum(n) OVER (PARTITION BY sector) AS share FROM pairs),
observed AS (SELECT f.agent, p.sector, count(*) AS n
             FROM first_use f JOIN p ON p.agent = f.agent AND p.nwo = f.nwo
             WHERE f.first_use_date IS NOT NULL AND p.sector IS NOT NULL GROUP BY ALL),
adjusted AS (SELECT o.agent, coalesce(s.actual, o.sector) AS sector, sum(o.n * coalesce(s.share, 1)) AS n
             FROM observed o LEFT JOIN shares s ON s.sector = o.sector GROUP BY ALL),
total AS (SELECT agent, sum(n) AS n FROM observed GROUP BY agent)
SELECT agent, sector, coalesce(o.n, 0)::BIGINT AS observed_repos, coalesce(a.n, 0)::DOUBLE AS adjusted_repos,
       coalesce(o.n, 0) / t.n AS observed_share, coalesce(a.n, 0) / t.n AS adjusted_share
FROM observed o FULL JOIN adjusted a USING (agent, sector) JOIN total t USING (agent)
