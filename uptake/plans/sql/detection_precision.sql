-- Share of hand-reviewed detections judged correct, per agent.
SELECT agent, count(is_correct)::BIGINT AS reviewed, count(*) FILTER (WHERE is_correct)::BIGINT AS correct,
       CASE WHEN count(is_correct) > 0 THEN (count(*) FILTER (WHERE is_correct)) / count(is_correct) END AS precision
FROM reviews GROUP BY agent
