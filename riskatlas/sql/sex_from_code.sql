-- sex_from_code: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, sex_id, CASE sex_id WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '3' THEN 'B' END AS sex_code FROM cause_deaths
