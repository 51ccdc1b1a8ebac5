-- Per agent: adopting repositories by the number of rules they show, and an estimate of those that show none.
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
uses AS (SELECT * FROM detections WHERE nwo IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
         AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
shown AS (SELECT agent, nwo, count(DISTINCT rule_id) AS n FROM (SELECT agent, nwo, unnest(rule_ids) AS rule_id FROM uses)
          GROUP BY agent, nwo),
f AS (SELECT agent, count(*) AS observed, count(*) FILTER (n = 1) AS once, count(*) FILTER (n = 2) AS twice
      FROM shown GROUP BY agent),
r AS (SELECT agent, count(*) AS rules FROM detection_rules GROUP BY agent),
e AS (SELECT agent, rules, coalesce(observed, 0) AS observed_repos, coalesce(once, 0) AS once_repos,
             coalesce(twice, 0) AS twice_repos,
             CASE WHEN rules > 1 THEN (rules - 1) / rules * coalesce(once, 0) * (coalesce(once, 0) - 1)
                                      / (2 * (coalesce(twice, 0) + 1)) END AS missed_repos
      FROM r LEFT JOIN f USING (agent))
SELECT *, missed_repos / nullif(observed_repos + missed_repos, 0) AS missed_share FROM e
