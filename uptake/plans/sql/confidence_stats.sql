-- Confidence statistics per agent over all prediction rows; NaN counts as missing.
WITH p AS (SELECT agent, CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS c FROM predictions)
SELECT agent, avg(c) AS mean_confidence, quantile_cont(c, 0.5) AS median_confidence,
       stddev_samp(c) AS std_confidence, min(c) AS min_confidence, max(c) AS max_confidence,
       count(*) FILTER (WHERE c > 0.9)::BIGINT AS above_09,
       count(*) FILTER (WHERE c > 0.8)::BIGINT AS above_08,
       count(*) FILTER (WHERE c > 0.7)::BIGINT AS above_07
FROM p GROUP BY agent
