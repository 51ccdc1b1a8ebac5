-- Adopting repositories per agent and first-use month, and those with a detection in each later month.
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
used AS (SELECT agent, nwo, counts_for_first_use, date_trunc('month', ts AT TIME ZONE 'UTC') AS month
         FROM detections WHERE nwo IS NOT NULL
  AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
adopters AS (SELECT agent, nwo, min(month) AS cohort FROM used WHERE counts_for_first_use GROUP BY ALL),
active AS (SELECT DISTINCT agent, nwo, cohort, date_diff('month', cohort, month) AS months_after
           FROM used JOIN adopters USING (agent, nwo)),
cohorts AS (SELECT agent, cohort, count(*) AS n FROM adopters GROUP BY agent, cohort),
grid AS (SELECT *, unnest(range(date_diff('month', cohort, TIMESTAMP '2026-02-01') + 1)) AS months_after
         FROM cohorts)
SELECT agent, strftime(cohort, '%Y-%m') AS cohort, months_after::INT AS months_after, n AS cohort_repos,
       count(nwo) AS active_repos, count(nwo) / n AS retention
FROM grid LEFT JOIN active USING (agent, cohort, months_after) GROUP BY agent, cohort, months_after, n
