-- Each prediction with the long description of its code, matched exactly as given.
WITH d(code, description) AS (VALUES
    ('11', 'Agriculture, Forestry, Fishing and Hunting'), ('21', 'Mining, Quarrying, and Oil and Gas Extraction'),
    ('22', 'Utilities'), ('23', 'Construction'), ('31', 'Manufacturing'), ('32', 'Manufacturing'),
    ('33', 'Manufacturing'), ('31-33', 'Manufacturing'), ('42', 'Wholesale Trade'), ('44', 'Retail Trade'),
    ('45', 'Retail Trade'), ('44-45', 'Retail Trade'), ('48', 'Transportation and Warehousing'),
    ('49', 'Transportation and Warehousing'), ('48-49', 'Transportation and Warehousing'),
    ('51', 'Information'), ('52', 'Finance and Insurance'), ('53', 'Real Estate and Rental and Leasing'),
    ('54', 'Professional, Scientific, and Technical Services'), ('55', 'Management of Companies and Enterprises'),
    ('56', 'Administrative and Support and Waste Management Services'), ('61', 'Educational Services'),
    ('62', 'Health Care and Social Assistance'), ('71', 'Arts, Entertainment, and Recreation'),
    ('72', 'Accommodation and Food Services'), ('81', 'Other Services (except Public Administration)'),
    ('92', 'Public Administration'))
SELECT p.nwo, p.agent, p.predicted_naics, d.description
FROM predictions p LEFT JOIN d ON d.code = p.predicted_naics
