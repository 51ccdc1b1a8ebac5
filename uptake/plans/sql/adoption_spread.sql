-- New adopters per agent and month, with those whose contributors had used the agent elsewhere.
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
uses AS (SELECT d.agent, d.nwo, d.ts, d.counts_for_first_use, c.author FROM detections d JOIN cur c USING (activity_id)
         WHERE d.nwo IS NOT NULL AND d.ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND d.ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
adopters AS (SELECT agent, nwo, min(ts) AS first_use_date FROM uses WHERE counts_for_first_use GROUP BY ALL),
people AS (SELECT nwo, author, min(ts) AS joined FROM cur
           WHERE nwo IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
             AND NOT ends_with(author, '[bot]') GROUP BY ALL),
pairs AS (
    SELECT a.agent, a.nwo, a.first_use_date, p.author,
           EXISTS (SELECT 1 FROM uses u WHERE u.agent = a.agent AND u.author = p.author AND u.nwo <> a.nwo
                   AND u.ts < a.first_use_date) AS carries
    FROM adopters a LEFT JOIN people p ON p.nwo = a.nwo AND p.joined <= a.first_use_date
)
SELECT agent, strftime(first_use_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT nwo) AS new_repos,
       count(DISTINCT nwo) FILTER (author IS NOT NULL) AS known_repos, count(DISTINCT nwo) FILTER (carries) AS carried_repos,
       count(DISTINCT author) FILTER (carries) AS carriers, carried_repos / nullif(known_repos, 0) AS carried_share
FROM pairs GROUP BY ALL
