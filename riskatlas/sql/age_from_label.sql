-- age_from_label: the expected result, in DuckDB SQL over the delivered tables.
SELECT age_name, COALESCE(CASE age_name WHEN '<5 years' THEN '0-14' WHEN '5-14 years' THEN '0-14' WHEN '15-49 years' THEN '15-49' WHEN '15-19 years' THEN '15-49' WHEN '20-24 years' THEN '15-49' WHEN '25-29 years' THEN '15-49' WHEN '30-34 years' THEN '15-49' WHEN '35-39 years' THEN '15-49' WHEN '40-44 years' THEN '15-49' WHEN '45-49 years' THEN '15-49' WHEN '50-69 years' THEN '50-69' WHEN '70+ years' THEN '70+' WHEN '70-74 years' THEN '70+' WHEN '75-79 years' THEN '70+' WHEN '80+ years' THEN '70+' END, CASE WHEN lower(age_name) LIKE '%all ages%' THEN 'ALL' END) AS age_group_code FROM (SELECT DISTINCT age_name FROM labelled_estimates)
