-- Each first-use row with the UTC month of its date.
SELECT nwo, agent, first_use_date, strftime(timezone('UTC', first_use_date), '%Y-%m') AS month
FROM first_use
