-- Adoptions per agent and sector with the report title, printed share and rank.
WITH labels(code, industry) AS (VALUES
    ('11', 'Agriculture, Forestry, Fishing and Hunting'),
    ('21', 'Mining, Quarrying, and Oil and Gas Extraction'),
    ('22', 'Utilities'), ('23', 'Construction'), ('31-33', 'Manufacturing'),
    ('42', 'Wholesale Trade'), ('44-45', 'Retail Trade'), ('48-49', 'Transportation and Warehousing'),
    ('51', 'Information'), ('52', 'Finance and Insurance'), ('53', 'Real Estate and Rental and Leasing'),
    ('54', 'Professional, Scientific, and Technical Services'),
    ('55', 'Management of Companies and Enterprises'), ('56', 'Administrative and Support Services'),
    ('61', 'Educational Services'), ('62', 'Health Care and Social Assistance'),
    ('71', 'Arts, Entertainment, and Recreation'), ('72', 'Accommodation and Food Services'),
    ('81', 'Other Services'), ('92', 'Public Administration')),
c AS (
    SELECT f.agent, p.predicted_naics AS code, count(*) AS repo_count
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE p.predicted_naics IS NOT NULL GROUP BY ALL
)
SELECT c.agent, c.code, coalesce(l.industry, 'Unknown') AS industry, c.repo_count::BIGINT AS repo_count,
       printf('%.1f%%', c.repo_count / (sum(c.repo_count) OVER (PARTITION BY c.agent)) * 100) AS percentage,
       (row_number() OVER (PARTITION BY c.agent ORDER BY c.repo_count DESC, c.code))::INTEGER AS rank
FROM c LEFT JOIN labels l ON l.code = c.code
