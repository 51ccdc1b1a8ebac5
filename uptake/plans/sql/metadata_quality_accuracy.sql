-- Prediction rows, mean confidence and accuracy by the metadata of a repository's latest crawl.
WITH latest AS (
    SELECT nwo, coalesce(regexp_matches(repo_description, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]'), false) AS has_description,
           coalesce(len(list_filter(repo_topics, lambda t: regexp_matches(t, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]'))) > 0, false) AS has_topics,
           coalesce(regexp_matches(readme, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]'), false) AS has_readme
    FROM repositories QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY collected_at DESC) = 1
),
rows AS (
    SELECT l.*, CASE WHEN NOT isnan(p.confidence) THEN p.confidence END AS confidence,
           regexp_replace(p.predicted_naics, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS predicted,
           v.true_naics AS actual
    FROM predictions p JOIN latest l ON l.nwo = p.nwo LEFT JOIN verified_labels v ON v.nwo = p.nwo
)
SELECT has_description, has_topics, has_readme, count(*) AS prediction_rows, avg(confidence) AS mean_confidence,
       count(*) FILTER (predicted IS NOT NULL AND actual IS NOT NULL) AS checked,
       avg((predicted = actual)::INT) AS accuracy
FROM rows GROUP BY ALL
