-- Uses per adopting repository, by agent and sector, and their share of the repositories' activity.
WITH cur AS (
    SELECT * FROM activity
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY ingested_at DESC) = 1
),
hits AS (
    SELECT c.activity_id, r.agent, c.nwo, c.kind, c.ts, r.rule_id, r.counts_for_first_use
    FROM cur c JOIN detection_rules r ON (r.kind = 'any' OR r.kind = c.kind)
    WHERE CASE
        WHEN r.ignore_case THEN
            CASE r.match
                WHEN 'contains' THEN contains(lower(CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END), lower(r.pattern))
                WHEN 'equals' THEN lower(CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END) = lower(r.pattern)
                ELSE starts_with(lower(CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END), lower(r.pattern))
            END
        ELSE
            CASE r.match
                WHEN 'contains' THEN contains(CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END, r.pattern)
                WHEN 'equals' THEN (CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END) = r.pattern
                ELSE starts_with(CASE r.field WHEN 'message' THEN c.message WHEN 'author' THEN c.author ELSE c.head_branch END, r.pattern)
            END
    END
),
detections AS (
    SELECT activity_id, agent, any_value(nwo) AS nwo, any_value(kind) AS kind, any_value(ts) AS ts,
           bool_or(counts_for_first_use) AS counts_for_first_use, list_sort(list(rule_id)) AS rule_ids
    FROM hits GROUP BY activity_id, agent
),
s AS (SELECT nwo, agent, confidence,
                  regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions),
n AS (SELECT *, CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS c FROM s),
p AS (SELECT nwo, agent, confidence,
             CASE WHEN c IN ('31', '32', '33') THEN '31-33' WHEN c IN ('44', '45') THEN '44-45'
                  WHEN c IN ('48', '49') THEN '48-49'
                  WHEN c IN ('11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55',
                             '56', '61', '62', '71', '72', '81', '92') THEN c END AS sector FROM n),
best AS (SELECT agent, nwo, sector FROM p WHERE sector IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY agent, nwo
             ORDER BY CASE WHEN isnan(confidence) THEN NULL ELSE confidence END DESC NULLS LAST, sector) = 1),
repos AS (SELECT agent, nwo, sector, count(*) AS uses, min(ts) AS since
          FROM detections JOIN best USING (agent, nwo) WHERE nwo IS NOT NULL
  AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
          GROUP BY ALL),
everything AS (SELECT r.agent, r.sector, count(*) AS all_activity FROM repos r JOIN cur c ON c.nwo = r.nwo
               WHERE c.ts >= r.since AND c.ts < TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL),
sums AS (SELECT agent, sector, count(*) AS repos, count(*) FILTER (uses = 1) AS one_time_repos,
                sum(uses)::BIGINT AS uses, median(uses)::DOUBLE AS median_uses FROM repos GROUP BY ALL)
SELECT agent, sector, repos, one_time_repos, uses, median_uses, all_activity, uses / all_activity AS agent_share
FROM sums JOIN everything USING (agent, sector)
