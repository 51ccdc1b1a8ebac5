-- Detections reviewed at least twice per agent, and how often all verdicts agree.
WITH d AS (
    SELECT agent, activity_id, count(*) AS verdicts, bool_and(is_correct) = bool_or(is_correct) AS same
    FROM reviews WHERE is_correct IS NOT NULL GROUP BY agent, activity_id
),
t AS (SELECT agent, count(*) AS n, count(*) FILTER (WHERE same) AS s FROM d WHERE verdicts >= 2 GROUP BY agent)
SELECT a.agent, coalesce(t.n, 0)::BIGINT AS reviewed_twice, coalesce(t.s, 0)::BIGINT AS agreeing,
       CASE WHEN coalesce(t.n, 0) > 0 THEN t.s / t.n END AS agreement
FROM (SELECT DISTINCT agent FROM reviews) a LEFT JOIN t ON t.agent = a.agent
