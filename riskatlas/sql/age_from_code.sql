-- age_from_code: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, age_id, CASE WHEN age_id IN ('1', '23') THEN '0-14' WHEN age_id IN ('8', '9', '10', '11', '12', '13', '14') THEN '15-49' WHEN age_id = '25' THEN '50-69' WHEN age_id IN ('19', '20', '21') THEN '70+' END AS age_group_code FROM cause_deaths
