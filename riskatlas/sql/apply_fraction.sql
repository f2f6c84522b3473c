-- apply_fraction: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, CASE disease_id WHEN 12 THEN 'smoking_lung_cancer' WHEN 41 THEN 'bmi_cardiovascular' WHEN 52 THEN 'pollution_respiratory' WHEN 57 THEN 'alcohol_cirrhosis' END AS pair, death_cases AS total_deaths,
       death_cases * CASE disease_id WHEN 12 THEN 0.75 WHEN 41 THEN 0.15 WHEN 52 THEN 0.20 WHEN 57 THEN 0.55 END::DOUBLE AS attributable_deaths
FROM registry_deaths WHERE disease_id IN (12, 41, 52, 57) AND death_cases IS NOT NULL
