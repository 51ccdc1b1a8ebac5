-- Adopters known per first-use month, grown by what earlier months gained from the same age on.
WITH reports AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01', max(date_trunc('month', ingested_at AT TIME ZONE 'UTC')),
                                  INTERVAL 1 MONTH)) AS report FROM activity
),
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
aged AS MATERIALIZED (SELECT agent, month, report, datediff('month', month, report) AS age, repos FROM counts WHERE report >= month),
months AS (SELECT a.agent, m.report AS month, r.report, datediff('month', m.report, r.report) AS age, coalesce(k.repos, 0) AS repos
           FROM (SELECT DISTINCT agent FROM aged) a, reports m JOIN reports r ON r.report >= m.report
           LEFT JOIN aged k ON k.agent = a.agent AND k.month = m.report AND k.report = r.report),
growth AS (SELECT a.agent, a.age, CASE WHEN sum(a.repos) = 0 THEN 1 ELSE sum(b.repos) / sum(a.repos) END AS factor
           FROM months a JOIN months b ON b.agent = a.agent AND b.month = a.month AND b.age = a.age + 1 GROUP BY ALL)
SELECT k.agent, strftime(k.month, '%Y-%m') AS month, k.age, k.repos AS known_repos,
       k.repos * coalesce((SELECT product(factor) FROM growth g WHERE g.agent = k.agent AND g.age >= k.age), 1) AS expected_repos
FROM aged k WHERE k.report = (SELECT max(report) FROM reports)
