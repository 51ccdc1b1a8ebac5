-- Display name and colour of each distinct non-null code in the predictions.
WITH labels(code, label) AS (VALUES
    ('11', 'Agriculture'), ('21', 'Mining'), ('22', 'Utilities'), ('23', 'Construction'),
    ('31-33', 'Manufacturing'), ('42', 'Wholesale Trade'), ('44-45', 'Retail Trade'),
    ('48-49', 'Transportation'), ('51', 'Information'), ('52', 'Finance'), ('53', 'Real Estate'),
    ('54', 'Professional Services'), ('55', 'Management'), ('56', 'Admin Services'),
    ('61', 'Education'), ('62', 'Healthcare'), ('71', 'Entertainment'), ('72', 'Accommodation'),
    ('81', 'Other Services'), ('92', 'Public Admin')),
colors(code, color) AS (VALUES
    ('54', '#2E86AB'), ('51', '#A23B72'), ('52', '#F18F01'), ('61', '#C73E1D'), ('71', '#6A0572'),
    ('56', '#95C623'), ('81', '#5C8001'), ('48-49', '#7B2D8E'), ('44-45', '#00A6A6'), ('62', '#E36397'),
    ('31-33', '#8B4513'), ('92', '#4A7C59'), ('11', '#DAA520'), ('72', '#FF6B6B'), ('53', '#20B2AA'),
    ('22', '#4169E1'), ('23', '#CD853F'), ('42', '#708090'), ('21', '#2F4F4F')),
codes AS (SELECT DISTINCT predicted_naics AS code FROM predictions WHERE predicted_naics IS NOT NULL)
SELECT c.code, c.code || ': ' || coalesce(l.label, c.code) AS name, coalesce(k.color, '#666666') AS color
FROM codes c LEFT JOIN labels l ON l.code = c.code LEFT JOIN colors k ON k.code = c.code
