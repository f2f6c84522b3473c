-- attribution_only_labelled: the expected result, in DuckDB SQL over the delivered tables.
SELECT pair, 'CHE' AS country_code, sex_code, 'ALL' AS age_group_code, year,
       COALESCE(SUM(val), 0.0) AS total_deaths, COALESCE(SUM(val), 0.0) AS attributable_deaths
FROM (
    SELECT CASE rei_id WHEN 99 THEN 'smoking_lung_cancer' WHEN 108 THEN 'bmi_cardiovascular'
                       WHEN 380 THEN 'pollution_respiratory' WHEN 102 THEN 'alcohol_cirrhosis' END AS pair,
           CASE sex_name WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' WHEN 'Both' THEN 'B' END AS sex_code,
           year, val
    FROM labelled_estimates
    WHERE source_file = 'attributable_deaths.csv' AND lower(location_name) LIKE '%swiss%'
      AND measure_name = 'Deaths' AND year BETWEEN 2014 AND 2018
) WHERE pair IS NOT NULL AND sex_code IS NOT NULL
GROUP BY pair, sex_code, year
