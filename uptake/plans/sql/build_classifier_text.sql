-- Classifier input text: stripped description, distinct topics, first 512 README tokens.
WITH latest AS (
    SELECT * FROM repositories
    QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY collected_at DESC) = 1
),
parts AS (
    SELECT nwo,
           nullif(regexp_replace(repo_description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS d,
           nullif(array_to_string(list_filter(repo_topics,
               lambda x, i: x IS NOT NULL AND x <> '' AND list_position(repo_topics, x) = i), ' '), '') AS t,
           CASE WHEN readme IS NOT NULL THEN nullif(array_to_string(list_slice(
               list_filter(regexp_split_to_array(readme, '[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda x: x <> ''), 1, 512), ' '), '') END AS r
    FROM latest
)
SELECT nwo, concat_ws(' ', d, t, r) AS text FROM parts
