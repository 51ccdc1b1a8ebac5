-- What each file of the data set holds: source rows, rejected ones, repeated ones and one row per repository.
WITH s AS (SELECT *, regexp_replace(predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM predictions),
c AS (SELECT *, CASE WHEN length(t) > 2 AND NOT contains(t, '-') THEN left(t, 2) ELSE t END AS c FROM s),
rows AS (
    SELECT 'predictions/' || agent || '_predictions.parquet' AS file, agent, nwo,
           coalesce(c IN ('11', '21', '22', '23', '31', '32', '33', '31-33', '42', '44', '45', '44-45', '48', '49',
                          '48-49', '51', '52', '53', '54', '55', '56', '61', '62', '71', '72', '81', '92'), false)
           AND (confidence IS NULL OR (NOT isnan(confidence) AND confidence BETWEEN 0 AND 1)) AS usable
    FROM c
    UNION ALL
    SELECT 'adoption_timing/' || agent || '_first_use.parquet', agent, nwo, first_use_date IS NOT NULL FROM first_use
)
SELECT file, agent, count(*) AS source_rows, count(*) FILTER (NOT usable) AS rejected_rows,
       count(*) FILTER (usable) - count(DISTINCT nwo) FILTER (usable) AS repeated_rows,
       count(DISTINCT nwo) FILTER (usable) AS file_rows
FROM rows GROUP BY ALL
