-- age_from_id_range: the expected result, in DuckDB SQL over the delivered tables.
SELECT age_id,
       CASE WHEN n BETWEEN 2 AND 4 THEN '0-14' WHEN n BETWEEN 8 AND 17 THEN '15-49'
            WHEN n BETWEEN 18 AND 21 THEN '50-69' WHEN n BETWEEN 22 AND 25 THEN '70+' END AS age_group_code
FROM (SELECT age_id, TRY_CAST(trim(age_id) AS INTEGER) AS n FROM (SELECT DISTINCT age_id FROM cause_deaths WHERE age_id IS NOT NULL))
