-- attribution_labelled: the expected result, in DuckDB SQL over the delivered tables.
WITH labelled_rows AS (
    SELECT source_file, CASE sex_name WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' END AS sex_code,
           COALESCE(CASE age_name WHEN '<5 years' THEN '0-14' WHEN '5-14 years' THEN '0-14' WHEN '15-49 years' THEN '15-49' WHEN '15-19 years' THEN '15-49' WHEN '20-24 years' THEN '15-49' WHEN '25-29 years' THEN '15-49' WHEN '30-34 years' THEN '15-49' WHEN '35-39 years' THEN '15-49' WHEN '40-44 years' THEN '15-49' WHEN '45-49 years' THEN '15-49' WHEN '50-69 years' THEN '50-69' WHEN '70+ years' THEN '70+' WHEN '70-74 years' THEN '70+' WHEN '75-79 years' THEN '70+' WHEN '80+ years' THEN '70+' END, CASE WHEN lower(age_name) LIKE '%all ages%' THEN 'ALL' END) AS age_group_code, cause_name, rei_name, year, val
    FROM labelled_estimates
    WHERE measure_name = 'Deaths' AND metric_name = 'Number' AND year BETWEEN 2013 AND 2023
      AND sex_name IN ('Male', 'Female')
),
labelled_totals AS (
    SELECT pair, sex_code, age_group_code, year, COALESCE(SUM(val), 0.0) AS total_deaths FROM (
        SELECT CASE cause_name WHEN 'Tracheal, bronchus, and lung cancer' THEN 'smoking_lung_cancer' WHEN 'Cardiovascular diseases' THEN 'bmi_cardiovascular' WHEN 'Ischemic heart disease' THEN 'bmi_cardiovascular' WHEN 'Chronic respiratory diseases' THEN 'pollution_respiratory' WHEN 'Chronic obstructive pulmonary disease' THEN 'pollution_respiratory' WHEN 'Cirrhosis and other chronic liver diseases' THEN 'alcohol_cirrhosis' END AS pair, sex_code, age_group_code, year, val
        FROM labelled_rows WHERE source_file = 'total_deaths.csv' AND age_group_code IS NOT NULL
    ) WHERE pair IS NOT NULL GROUP BY pair, sex_code, age_group_code, year
),
labelled_attr AS (
    SELECT pair, sex_code, age_group_code, year, COALESCE(SUM(val), 0.0) AS attributable_deaths FROM (
        SELECT CASE WHEN rei_name = 'Smoking' AND cause_name = 'Tracheal, bronchus, and lung cancer' THEN 'smoking_lung_cancer' WHEN rei_name = 'High body-mass index' AND cause_name IN ('Cardiovascular diseases', 'Ischemic heart disease') THEN 'bmi_cardiovascular' WHEN rei_name = 'Particulate matter pollution' AND cause_name IN ('Chronic respiratory diseases', 'Chronic obstructive pulmonary disease') THEN 'pollution_respiratory' WHEN rei_name = 'High alcohol use' AND cause_name = 'Cirrhosis and other chronic liver diseases' THEN 'alcohol_cirrhosis' END AS pair, sex_code, age_group_code, year, val
        FROM labelled_rows WHERE source_file = 'attributable_deaths.csv' AND age_group_code IS NOT NULL
    ) WHERE pair IS NOT NULL GROUP BY pair, sex_code, age_group_code, year
),
labelled_join AS (
    SELECT t.pair, t.sex_code, t.age_group_code, t.year, t.total_deaths,
           COALESCE(a.attributable_deaths, 0.0) AS attributable_deaths
    FROM labelled_totals t
    LEFT JOIN labelled_attr a
      ON a.pair = t.pair AND a.sex_code = t.sex_code AND a.age_group_code = t.age_group_code
     AND a.year = t.year
),
attribution_labelled AS (
    SELECT pair, 'CHE' AS country_code, sex_code, age_group_code, year, total_deaths, attributable_deaths
    FROM labelled_join
)
SELECT * FROM attribution_labelled
