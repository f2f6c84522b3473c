-- sex_from_text: the expected result, in DuckDB SQL over the delivered tables.
SELECT line_no, sex, CASE WHEN sex IS NULL THEN NULL WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' ELSE 'B' END AS sex_code FROM population_counts
