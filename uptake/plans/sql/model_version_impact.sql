-- Repositories per pair of sectors that the old and the new model version predict, with the labels each matches.
WITH ok AS (
    SELECT DISTINCT nwo, model_version, logits FROM class_scores
    WHERE logits IS NOT NULL AND len(logits) = 20
      AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR NOT isfinite(x))) = 0
),
s AS (
    SELECT nwo, model_version, logits, list_max(logits) AS m, list_position(logits, list_max(logits)) AS i FROM ok
),
p AS (
    SELECT nwo, model_version, 1.0 / list_sum(list_transform(logits, lambda x: exp(x - m))) AS confidence,
           ['11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55', '56', '61',
            '62', '71', '72', '81', '92'][i] AS sector
    FROM s
)
SELECT o.sector AS old_sector, n.sector AS new_sector, count(*) AS repos, count(v.true_naics) AS labelled,
       count(*) FILTER (v.true_naics = o.sector) AS old_right, count(*) FILTER (v.true_naics = n.sector) AS new_right,
       avg(n.confidence - o.confidence) AS confidence_change
FROM p o JOIN p n ON n.nwo = o.nwo LEFT JOIN verified_labels v ON v.nwo = o.nwo
WHERE o.model_version = 'v1' AND n.model_version = 'v2'
GROUP BY ALL
