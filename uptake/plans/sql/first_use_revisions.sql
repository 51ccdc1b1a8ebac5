-- First uses per agent and month as known at the end of every month, and as known in the end.
WITH reports AS (SELECT DISTINCT date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS report FROM activity),
cur AS (
    SELECT r.report, a.* FROM reports r
    JOIN activity a ON date_trunc('month', a.ingested_at AT TIME ZONE 'UTC') <= r.report
    QUALIFY row_number() OVER (PARTITION BY r.report, a.activity_id ORDER BY a.ingested_at DESC) = 1
),
hits AS (
    SELECT c.report, c.activity_id, r.agent, c.nwo, c.kind, c.ts, r.rule_id, r.counts_for_first_use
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
known AS (SELECT report, agent, nwo, date_trunc('month', min(ts) AT TIME ZONE 'UTC') AS month FROM hits
          WHERE counts_for_first_use AND nwo IS NOT NULL
  AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
          GROUP BY report, agent, nwo),
counts AS (SELECT agent, report, month, count(*) AS repos FROM known GROUP BY ALL),
final AS (SELECT agent, month, repos AS final_repos FROM counts WHERE report = (SELECT max(report) FROM reports))
SELECT agent, strftime(report, '%Y-%m') AS report_month, strftime(month, '%Y-%m') AS month, repos,
       coalesce(final_repos, 0) AS final_repos
FROM counts LEFT JOIN final USING (agent, month)
