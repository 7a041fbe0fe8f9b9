-- Every stored wage as an annual amount by its unit tag.
SELECT id, country_code, year, wage_local_currency, wage_local::DOUBLE AS wage_local,
       wage_local::DOUBLE * CASE WHEN wage_local_currency LIKE '%\_hourly' ESCAPE '\' THEN 2080
                                 WHEN wage_local_currency LIKE '%\_monthly' ESCAPE '\' THEN 12
                                 WHEN wage_local_currency LIKE '%\_annual' ESCAPE '\' THEN 1 END AS annual_local
FROM wage_facts
