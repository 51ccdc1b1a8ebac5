-- First uses found in activity, counted by month and scored sector over the grid of both.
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
derived AS (SELECT nwo, agent, min(ts) AS first_use_date FROM detections
WHERE counts_for_first_use AND nwo IS NOT NULL
  AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY agent, nwo),
latest AS (
    SELECT nwo, logits FROM class_scores
    WHERE logits IS NOT NULL AND len(logits) = 20
      AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR NOT isfinite(x))) = 0
    QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY scored_at DESC, model_version DESC) = 1
),
cells AS (
    SELECT agent, strftime(first_use_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
           ['11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55', '56', '61',
            '62', '71', '72', '81', '92'][list_position(logits, list_max(logits))] AS code, count(*) AS n
    FROM derived JOIN latest USING (nwo) GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT agent, month FROM cells) JOIN (SELECT DISTINCT agent, code FROM cells) USING (agent))
SELECT agent, month, code, coalesce(n, 0)::BIGINT AS new_repos,
       (sum(coalesce(n, 0)) OVER (PARTITION BY agent, code ORDER BY month))::BIGINT AS cumulative_repos
FROM grid LEFT JOIN cells USING (agent, month, code)
