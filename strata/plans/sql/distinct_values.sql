-- Distinct unit tags of stored wages.
SELECT DISTINCT wage_local_currency AS value FROM wage_facts
