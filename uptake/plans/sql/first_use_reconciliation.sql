-- Agreement per agent between delivered and derived first uses.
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
derived AS (
    SELECT agent, nwo, min(ts) AS d FROM detections
    WHERE counts_for_first_use AND nwo IS NOT NULL
      AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
    GROUP BY agent, nwo
),
delivered AS (SELECT agent, nwo, min(first_use_date) AS d FROM first_use WHERE nwo IS NOT NULL GROUP BY agent, nwo),
j AS (
    SELECT coalesce(a.agent, b.agent) AS agent, a.nwo IS NOT NULL AS in_a, b.nwo IS NOT NULL AS in_b,
           strftime(timezone('UTC', a.d), '%Y-%m') = strftime(timezone('UTC', b.d), '%Y-%m') AS same
    FROM delivered a FULL JOIN derived b ON a.agent = b.agent AND a.nwo = b.nwo
)
SELECT agent, count(*) FILTER (WHERE in_a AND NOT in_b)::BIGINT AS only_delivered,
       count(*) FILTER (WHERE in_b AND NOT in_a)::BIGINT AS only_derived,
       count(*) FILTER (WHERE in_a AND in_b)::BIGINT AS both,
       count(*) FILTER (WHERE in_a AND in_b AND coalesce(same, false))::BIGINT AS same_month
FROM j GROUP BY agent
