-- One overview line per agent with joined rows.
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
j AS (
    SELECT f.agent, f.first_use_date, p.predicted_naics AS code
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
),
merged AS (
    SELECT agent, count(*) AS merged_rows,
           strftime(timezone('UTC', min(first_use_date)), '%Y-%m') || ' to ' ||
           strftime(timezone('UTC', max(first_use_date)), '%Y-%m') AS date_range
    FROM j GROUP BY agent
),
per_code AS (SELECT agent, code, count(*) AS n FROM j WHERE code IS NOT NULL GROUP BY ALL),
top AS (
    SELECT agent, code, n, sum(n) OVER (PARTITION BY agent) AS coded
    FROM per_code QUALIFY row_number() OVER (PARTITION BY agent ORDER BY n DESC, code) = 1
)
SELECT m.agent,
       (SELECT count(*) FROM predictions p WHERE p.agent = m.agent)::BIGINT AS prediction_rows,
       (SELECT count(*) FROM first_use f WHERE f.agent = m.agent)::BIGINT AS first_use_rows,
       m.merged_rows::BIGINT AS merged_rows, m.date_range,
       t.code || ' (' || left(coalesce(l.industry, 'Unknown'), 20) || '...)' AS top_industry,
       printf('%.1f%%', t.n / t.coded * 100) AS top_industry_pct
FROM merged m LEFT JOIN top t ON t.agent = m.agent LEFT JOIN labels l ON l.code = t.code
