-- Adoption rows and distinct repositories per agent, sector and latest-crawl language.
WITH latest AS (
    SELECT nwo, language FROM repositories
    QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY collected_at DESC) = 1
),
a AS (
    SELECT f.agent, f.nwo, p.predicted_naics AS code
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
)
SELECT a.agent, a.code, l.language, count(*)::BIGINT AS adoptions, count(DISTINCT a.nwo)::BIGINT AS repos
FROM a LEFT JOIN latest l ON l.nwo = a.nwo
GROUP BY a.agent, a.code, l.language
