-- Each prediction's code stripped of white space and cut to two characters when longer and not a range.
WITH s AS (SELECT nwo, agent, predicted_naics,
                  regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions)
SELECT nwo, agent, predicted_naics,
       CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS normalized_code
FROM s
