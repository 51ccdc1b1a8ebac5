-- Each prediction's raw code mapped to one of the 20 report sectors.
WITH s AS (SELECT nwo, agent, predicted_naics,
                  regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions),
n AS (SELECT *, CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS c FROM s)
SELECT nwo, agent, predicted_naics,
       CASE WHEN c IN ('31', '32', '33') THEN '31-33' WHEN c IN ('44', '45') THEN '44-45'
            WHEN c IN ('48', '49') THEN '48-49'
            WHEN c IN ('11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55',
                       '56', '61', '62', '71', '72', '81', '92') THEN c END AS sector_code
FROM n
