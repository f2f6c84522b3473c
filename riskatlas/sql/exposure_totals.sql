-- exposure_totals: the expected result, in DuckDB SQL over the delivered tables.
SELECT table_name, sex_code, year, SUM(COALESCE(value, 0.0)) AS total FROM (
    SELECT table_name, CASE WHEN sex IS NULL THEN NULL WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' ELSE 'B' END AS sex_code, year, value
    FROM exposure_values WHERE year BETWEEN 2013 AND 2023
) WHERE sex_code IN ('M', 'F') GROUP BY table_name, sex_code, year
