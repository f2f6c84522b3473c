-- population_coverage: the expected result, in DuckDB SQL over the delivered tables.
SELECT sex_code, year, COUNT(*) AS rows,
       SUM(CASE WHEN country = 'DEU' THEN 1 ELSE 0 END) AS national_rows,
       SUM(CASE WHEN country <> 'DEU' THEN 1 ELSE 0 END) AS regional_rows,
       SUM(CASE WHEN upper(trim(age_group)) = 'TOTAL' THEN 1 ELSE 0 END) AS total_age_rows,
       SUM(CASE WHEN regexp_matches(upper(trim(age_group)), '^[0-9]+-[0-9]+') THEN 1 ELSE 0 END) AS range_age_rows,
       SUM(COALESCE(value, 0.0)) AS population,
       SUM(CASE WHEN country = 'DEU' THEN COALESCE(value, 0.0) ELSE 0.0 END) AS national_population
FROM (
    SELECT country, CASE WHEN sex IS NULL THEN NULL WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' ELSE 'B' END AS sex_code, age_group, year, value
    FROM population_counts WHERE year BETWEEN 2013 AND 2023
) WHERE sex_code IN ('M', 'F')
GROUP BY sex_code, year
