-- Every first-use row paired with every prediction row of the same agent and repository.
SELECT f.agent, f.nwo, f.first_use_date, p.predicted_naics,
       strftime(timezone('UTC', f.first_use_date), '%Y-%m') AS month
FROM first_use f JOIN predictions p ON f.agent = p.agent AND f.nwo = p.nwo
