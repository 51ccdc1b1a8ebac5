-- Predicted sector, softmax confidence and review flag from well-formed class scores.
WITH ok AS (
    SELECT nwo, model_version, logits FROM class_scores
    WHERE logits IS NOT NULL AND len(logits) = 20
      AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR NOT isfinite(x))) = 0
),
s AS (
    SELECT nwo, model_version, logits, list_max(logits) AS m, list_position(logits, list_max(logits)) AS i FROM ok
),
p AS (SELECT *, 1.0 / list_sum(list_transform(logits, lambda x: exp(x - m))) AS conf FROM s)
SELECT nwo, model_version,
       ['11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55', '56', '61',
        '62', '71', '72', '81', '92'][i] AS predicted_naics,
       conf AS confidence, conf < 0.5 AS needs_review
FROM p
