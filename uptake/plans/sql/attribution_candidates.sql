-- Lines, authors and branch prefixes without a rule that go with an agent's detections, by log-likelihood ratio.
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
texts AS (SELECT activity_id, nwo, 'message' AS field,
                 regexp_replace(unnest(string_split(lower(message), chr(10))), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS mark FROM cur
          UNION ALL SELECT activity_id, nwo, 'author', lower(author) FROM cur
          UNION ALL SELECT activity_id, nwo, 'head_branch', lower(split_part(head_branch, '/', 1)) || '/' FROM cur WHERE contains(head_branch, '/')),
marks AS (SELECT DISTINCT activity_id, nwo, field, mark FROM texts t WHERE mark <> '' AND NOT EXISTS (
    SELECT 1 FROM detection_rules r WHERE r.field = t.field AND CASE r.match
        WHEN 'contains' THEN contains(t.mark, lower(r.pattern)) WHEN 'equals' THEN t.mark = lower(r.pattern)
        ELSE starts_with(t.mark, lower(r.pattern)) END)),
m AS (SELECT field, mark, count(*) AS all_rows FROM marks GROUP BY field, mark),
a AS (SELECT agent, count(*) AS detected FROM detections GROUP BY agent),
b AS (SELECT agent, field, mark, count(*) AS agent_rows, count(DISTINCT m.nwo) AS agent_repos
      FROM marks m JOIN detections d USING (activity_id) GROUP BY agent, field, mark),
t AS (SELECT count(*) AS n FROM cur),
o AS (SELECT *, unnest([
          {'o': agent_rows, 'e': all_rows * detected}, {'o': all_rows - agent_rows, 'e': all_rows * (n - detected)},
          {'o': detected - agent_rows, 'e': (n - all_rows) * detected},
          {'o': n - all_rows - detected + agent_rows, 'e': (n - all_rows) * (n - detected)}]) AS c
      FROM b JOIN m USING (field, mark) JOIN a USING (agent), t),
s AS (SELECT agent, field, mark, all_rows, agent_rows, agent_repos,
             2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o * n / c.e) ELSE 0 END) AS score
      FROM o WHERE agent_rows * n > all_rows * detected GROUP BY ALL)
SELECT * FROM s WHERE agent_repos >= 3 AND score >= 10.83
