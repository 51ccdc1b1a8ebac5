-- Sectors at least as likely as the true sector is in nine of ten calibration labels, and always the likeliest.
WITH ok AS (SELECT * FROM class_scores WHERE len(logits) = 20 AND len(list_filter(logits, lambda x: isfinite(x))) = 20),
latest AS (SELECT nwo, logits FROM ok QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY scored_at DESC, model_version DESC) = 1),
e AS (SELECT nwo, unnest(range(1, 21)) AS place, unnest(logits) AS score, exp(unnest(logits) - list_max(logits)) AS e FROM latest),
p AS (SELECT nwo, place, score, ['11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52', '53', '54', '55', '56', '61', '62', '71', '72', '81', '92'][place] AS code, e / sum(e) OVER (PARTITION BY nwo) AS p,
             row_number() OVER (PARTITION BY nwo ORDER BY score DESC, place) AS nth FROM e),
known AS (SELECT p, row_number() OVER (ORDER BY p DESC) AS nth, count(*) OVER () AS n
          FROM p JOIN verified_labels l ON l.nwo = p.nwo AND l.true_naics = p.code WHERE label_set = 'calibration'),
cut AS (SELECT coalesce(max(p) FILTER (nth = (9 * (n + 1) + 9) // 10), 0) AS least FROM known)
SELECT nwo, min(code) FILTER (nth = 1) AS predicted_naics, count(*)::INTEGER AS n_sectors, list(code ORDER BY nth) AS sectors
FROM p, cut WHERE nth = 1 OR p >= least * (1 - 1e-12) GROUP BY nwo
