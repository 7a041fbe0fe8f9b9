-- The eight unemployment fact rows with the smallest id.
SELECT * FROM unemployment_facts ORDER BY id LIMIT 8
