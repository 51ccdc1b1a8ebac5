-- Uses of an agent in a repository, split where more than seven days pass between two of them.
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
uses AS (SELECT d.agent, d.nwo, d.ts, c.author FROM detections d JOIN cur c USING (activity_id)
         WHERE d.nwo IS NOT NULL AND d.ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND d.ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
marked AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 604800000000, true) AS new
           FROM uses WINDOW w AS (PARTITION BY agent, nwo ORDER BY ts)),
numbered AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY agent, nwo ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT agent, nwo, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS uses, count(DISTINCT author) AS authors
FROM numbered GROUP BY agent, nwo, session
