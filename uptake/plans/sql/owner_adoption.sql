-- Adopting repositories and owners per agent and sector; an owner counts in the sector of most of its repositories.
WITH s AS (SELECT nwo, agent,
                  regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions),
n AS (SELECT *, CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS c FROM s),
p AS (SELECT nwo, agent,
             CASE WHEN c IN ('31', '32', '33') THEN '31-33' WHEN c IN ('44', '45') THEN '44-45'
                  WHEN c IN ('48', '49') THEN '48-49'
                  WHEN c IN ('11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55',
                             '56', '61', '62', '71', '72', '81', '92') THEN c END AS sector FROM n),
adopted AS (SELECT DISTINCT f.agent, f.nwo, split_part(f.nwo, '/', 1) AS owner, p.sector
            FROM first_use f JOIN p ON p.agent = f.agent AND p.nwo = f.nwo
            WHERE f.first_use_date IS NOT NULL AND p.sector IS NOT NULL),
o AS (SELECT agent, owner, sector, count(*) AS n,
             row_number() OVER (PARTITION BY agent, owner ORDER BY count(*) DESC, sector) AS place,
             count(*) OVER (PARTITION BY agent, owner) AS sectors
      FROM adopted GROUP BY agent, owner, sector),
r AS (SELECT agent, sector, sum(n)::BIGINT AS repos, count(*) FILTER (place = 1) AS owners,
             count(*) FILTER (place = 1 AND sectors > 1) AS mixed_owners
      FROM o GROUP BY agent, sector)
SELECT agent, sector, repos, owners, mixed_owners, repos / sum(repos) OVER (PARTITION BY agent) AS repo_share,
       owners / sum(owners) OVER (PARTITION BY agent) AS owner_share
FROM r
