-- attribution_from_rates: the expected result, in DuckDB SQL over the delivered tables.
WITH sexed_population AS (
    SELECT CASE WHEN sex IS NULL THEN NULL WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' ELSE 'B' END AS sex_code, year, value
    FROM population_counts WHERE year BETWEEN 2013 AND 2023
),
population_total AS (
    SELECT sex_code, year, SUM(COALESCE(value, 0.0)) AS population
    FROM sexed_population WHERE sex_code IN ('M', 'F') GROUP BY sex_code, year
),
kept_rates AS (
    SELECT line_no, table_name, sex_code, year, COALESCE(rate, 0.0) AS rate FROM (
        SELECT line_no, table_name, CASE WHEN sex IS NULL THEN NULL WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' ELSE 'B' END AS sex_code, year, rate
        FROM death_rates WHERE year BETWEEN 2013 AND 2023
    ) WHERE sex_code IN ('M', 'F')
),
last_rates AS (
    SELECT table_name, sex_code, year, line_no, rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, sex_code, year ORDER BY line_no DESC) AS rn
        FROM kept_rates
    ) WHERE rn = 1
),
rate_counts AS (
    SELECT r.table_name, r.sex_code, r.year,
           CASE WHEN p.population > 0 THEN r.rate / 100000.0 * p.population ELSE 0.0 END AS deaths
    FROM last_rates r
    LEFT JOIN population_total p ON p.sex_code = r.sex_code AND p.year = r.year
    WHERE r.table_name IN ('dm_lung_cancer_sdr', 'dm_ischaemic_heart_sdr',
                           'dm_chronic_lover_respiratory_sdr', 'dm_liver_disiasee_sdr')
),
attribution_from_rates AS (
    SELECT CASE table_name WHEN 'dm_lung_cancer_sdr' THEN 'smoking_lung_cancer' WHEN 'dm_ischaemic_heart_sdr' THEN 'bmi_cardiovascular' WHEN 'dm_chronic_lover_respiratory_sdr' THEN 'pollution_respiratory' WHEN 'dm_liver_disiasee_sdr' THEN 'alcohol_cirrhosis' END AS pair, 'DEU' AS country_code, sex_code, 'ALL' AS age_group_code, year,
           deaths AS total_deaths, deaths * CASE table_name WHEN 'dm_lung_cancer_sdr' THEN 0.80 WHEN 'dm_ischaemic_heart_sdr' THEN 0.15 WHEN 'dm_chronic_lover_respiratory_sdr' THEN 0.20 WHEN 'dm_liver_disiasee_sdr' THEN 0.48 END::DOUBLE AS attributable_deaths
    FROM rate_counts
)
SELECT * FROM attribution_from_rates
