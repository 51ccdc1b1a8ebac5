-- Month by sector adoption counts, one column per report sector plus the rest.
WITH a AS (
    SELECT f.agent, strftime(timezone('UTC', f.first_use_date), '%Y-%m') AS month, p.predicted_naics AS code
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL
)
SELECT agent, month,
    count(*) FILTER (WHERE code = '11')::BIGINT AS "11", count(*) FILTER (WHERE code = '21')::BIGINT AS "21",
    count(*) FILTER (WHERE code = '22')::BIGINT AS "22", count(*) FILTER (WHERE code = '23')::BIGINT AS "23",
    count(*) FILTER (WHERE code = '31-33')::BIGINT AS "31-33", count(*) FILTER (WHERE code = '42')::BIGINT AS "42",
    count(*) FILTER (WHERE code = '44-45')::BIGINT AS "44-45", count(*) FILTER (WHERE code = '48-49')::BIGINT AS "48-49",
    count(*) FILTER (WHERE code = '51')::BIGINT AS "51", count(*) FILTER (WHERE code = '52')::BIGINT AS "52",
    count(*) FILTER (WHERE code = '53')::BIGINT AS "53", count(*) FILTER (WHERE code = '54')::BIGINT AS "54",
    count(*) FILTER (WHERE code = '55')::BIGINT AS "55", count(*) FILTER (WHERE code = '56')::BIGINT AS "56",
    count(*) FILTER (WHERE code = '61')::BIGINT AS "61", count(*) FILTER (WHERE code = '62')::BIGINT AS "62",
    count(*) FILTER (WHERE code = '71')::BIGINT AS "71", count(*) FILTER (WHERE code = '72')::BIGINT AS "72",
    count(*) FILTER (WHERE code = '81')::BIGINT AS "81", count(*) FILTER (WHERE code = '92')::BIGINT AS "92",
    count(*) FILTER (WHERE code NOT IN ('11', '21', '22', '23', '31-33', '42', '44-45', '48-49', '51', '52',
                                        '53', '54', '55', '56', '61', '62', '71', '72', '81', '92'))::BIGINT AS other_codes,
    count(*)::BIGINT AS total
FROM a GROUP BY agent, month
