-- Order of sector series by final cumulative count (the code's total adoptions).
WITH t AS (
    SELECT f.agent, p.predicted_naics AS code, count(*) AS final_repos
    FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
    WHERE f.first_use_date IS NOT NULL AND p.predicted_naics IS NOT NULL GROUP BY ALL
)
SELECT agent, code, final_repos::BIGINT AS final_repos,
       (row_number() OVER (PARTITION BY agent ORDER BY final_repos DESC, code))::INTEGER AS rank
FROM t
