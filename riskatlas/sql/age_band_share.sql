-- age_band_share: the expected result, in DuckDB SQL over the delivered tables.
WITH coded_totals AS (
    SELECT cause_id, CASE sex_id WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '3' THEN 'B' END AS sex_code, CASE WHEN age_id IN ('1', '23') THEN '0-14' WHEN age_id IN ('8', '9', '10', '11', '12', '13', '14') THEN '15-49' WHEN age_id = '25' THEN '50-69' WHEN age_id IN ('19', '20', '21') THEN '70+' END AS age_group_code,
           year, COALESCE(value, 0.0) AS value
    FROM cause_deaths
    WHERE measure_id = '1' AND metric_id = '1' AND year BETWEEN 2014 AND 2023 AND sex_id IN ('1', '2', '3') AND age_id IN ('1', '23', '8', '9', '10', '11', '12', '13', '14', '25', '19', '20', '21')
),
coded_risks AS (
    SELECT * FROM (
        SELECT CASE WHEN risk_id = '99' AND cause_id = '426' THEN 'smoking_lung_cancer' WHEN risk_id = '108' AND cause_id IN ('493', '498') THEN 'bmi_cardiovascular' WHEN risk_id = '85' AND cause_id IN ('509', '322') THEN 'pollution_respiratory' WHEN risk_id = '102' AND cause_id = '521' THEN 'alcohol_cirrhosis' END AS pair, cause_id, CASE sex_id WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '3' THEN 'B' END AS sex_code,
               CASE WHEN age_id IN ('1', '23') THEN '0-14' WHEN age_id IN ('8', '9', '10', '11', '12', '13', '14') THEN '15-49' WHEN age_id = '25' THEN '50-69' WHEN age_id IN ('19', '20', '21') THEN '70+' END AS age_group_code, year, COALESCE(value, 0.0) AS value
        FROM risk_deaths
        WHERE measure_id = '1' AND metric_id = '1' AND year BETWEEN 2014 AND 2023 AND sex_id IN ('1', '2', '3') AND age_id IN ('1', '23', '8', '9', '10', '11', '12', '13', '14', '25', '19', '20', '21')
    ) WHERE pair IS NOT NULL
),
total_cells AS (
    SELECT cause_id, sex_code, age_group_code, year, SUM(value) AS total_deaths
    FROM coded_totals GROUP BY cause_id, sex_code, age_group_code, year
),
attr_cells AS (
    SELECT pair, cause_id, sex_code, age_group_code, year, SUM(value) AS attributable_deaths
    FROM coded_risks GROUP BY pair, cause_id, sex_code, age_group_code, year
),
cause_join AS (
    SELECT a.pair, a.cause_id, a.sex_code, a.age_group_code, a.year,
           COALESCE(t.total_deaths, 0.0) AS total_deaths, a.attributable_deaths
    FROM attr_cells a
    LEFT JOIN total_cells t
      ON t.cause_id = a.cause_id AND t.sex_code = a.sex_code
     AND t.age_group_code = a.age_group_code AND t.year = a.year
),
attribution_coded AS (
    SELECT pair, 'USA' AS country_code, sex_code, age_group_code, year,
           SUM(total_deaths) AS total_deaths, SUM(attributable_deaths) AS attributable_deaths
    FROM cause_join GROUP BY pair, sex_code, age_group_code, year
),
sexed_population AS (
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
),
registry_rolled AS (
    SELECT year_id, gender_id, disease_id, SUM(death_cases) AS deaths
    FROM registry_deaths
    WHERE gender_id IN (1, 2) AND death_cases > 0
    GROUP BY year_id, gender_id, disease_id
),
year_map AS (
    SELECT year_id, year FROM (
        SELECT year_id, year, ROW_NUMBER() OVER (PARTITION BY year_id ORDER BY line_no DESC) AS rn
        FROM year_codes
    ) WHERE rn = 1
),
attribution_from_registry AS (
    SELECT CASE disease_id WHEN 12 THEN 'smoking_lung_cancer' WHEN 41 THEN 'bmi_cardiovascular' WHEN 52 THEN 'pollution_respiratory' WHEN 57 THEN 'alcohol_cirrhosis' END AS pair, 'SWE' AS country_code,
           CASE r.gender_id WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sex_code,
           'ALL' AS age_group_code, y.year, r.deaths AS total_deaths,
           r.deaths * CASE disease_id WHEN 12 THEN 0.75 WHEN 41 THEN 0.15 WHEN 52 THEN 0.20 WHEN 57 THEN 0.55 END::DOUBLE AS attributable_deaths
    FROM registry_rolled r JOIN year_map y ON y.year_id = r.year_id
    WHERE y.year BETWEEN 2013 AND 2023 AND r.disease_id IN (12, 41, 52, 57)
),
labelled_rows AS (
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
),
union_sources AS (
    SELECT * FROM attribution_coded
    UNION ALL SELECT * FROM attribution_from_rates
    UNION ALL SELECT * FROM attribution_from_registry
    UNION ALL SELECT * FROM attribution_labelled
),
dim_country(country_id, country_code, country_name) AS (
    VALUES (1, 'CHE', 'Switzerland'), (2, 'DEU', 'Germany'), (3, 'SWE', 'Sweden'), (4, 'USA', 'United States')
),
dim_sex(sex_id, sex_code, sex_name) AS (VALUES (1, 'M', 'Male'), (2, 'F', 'Female'), (3, 'B', 'Both')),
dim_age_group(age_group_id, age_group_code) AS (
    VALUES (1, '0-14'), (2, '15-49'), (3, '50-69'), (4, '70+'), (5, 'ALL')
),
dim_year(year_id, year) AS (
    VALUES (1, 2013), (2, 2014), (3, 2015), (4, 2016), (5, 2017), (6, 2018), (7, 2019), (8, 2020),
           (9, 2021), (10, 2022), (11, 2023)
),
resolved AS (
    SELECT u.pair, c.country_id, s.sex_id, a.age_group_id, y.year_id,
           u.total_deaths, u.attributable_deaths
    FROM union_sources u
    JOIN dim_country c ON c.country_code = u.country_code
    JOIN dim_sex s ON s.sex_code = u.sex_code
    JOIN dim_age_group a ON a.age_group_code = u.age_group_code
    JOIN dim_year y ON y.year = u.year
),
facts AS (
    SELECT pair,
           CAST(ROW_NUMBER() OVER (PARTITION BY pair ORDER BY country_id, sex_id, age_group_id, year_id) AS BIGINT) AS fact_id,
           country_id, sex_id, age_group_id, year_id,
           CAST(CASE WHEN ((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) = floor((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200)) AND CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS HUGEINT) % 2 <> 0) THEN (CASE WHEN (((((total_deaths * 200.0) - CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths)) * 200.0 - (total_deaths * 200.0)) + (total_deaths - ((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths))) * 200.0)) = 0 OR ((((total_deaths * 200.0) - CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths)) * 200.0 - (total_deaths * 200.0)) + (total_deaths - ((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths))) * 200.0)) > 0 AND CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE) > 0) OR ((((total_deaths * 200.0) - CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths)) * 200.0 - (total_deaths * 200.0)) + (total_deaths - ((total_deaths * 134217729.0) - ((total_deaths * 134217729.0) - total_deaths))) * 200.0)) < 0 AND CAST((CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE) < 0))) = (CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) > 0) THEN CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) + 0.005 ELSE CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)) - 0.005 END) ELSE round(CAST(CAST(total_deaths AS VARCHAR) AS DECIMAL(30, 8)), 2) END AS DECIMAL(15, 2)) AS total_deaths,
           CAST(CASE WHEN ((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) = floor((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200)) AND CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS HUGEINT) % 2 <> 0) THEN (CASE WHEN (((((attributable_deaths * 200.0) - CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths)) * 200.0 - (attributable_deaths * 200.0)) + (attributable_deaths - ((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths))) * 200.0)) = 0 OR ((((attributable_deaths * 200.0) - CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths)) * 200.0 - (attributable_deaths * 200.0)) + (attributable_deaths - ((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths))) * 200.0)) > 0 AND CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE) > 0) OR ((((attributable_deaths * 200.0) - CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE)) + ((((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths)) * 200.0 - (attributable_deaths * 200.0)) + (attributable_deaths - ((attributable_deaths * 134217729.0) - ((attributable_deaths * 134217729.0) - attributable_deaths))) * 200.0)) < 0 AND CAST((CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) * 200) AS DOUBLE) < 0))) = (CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) > 0) THEN CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) + 0.005 ELSE CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)) - 0.005 END) ELSE round(CAST(CAST(attributable_deaths AS VARCHAR) AS DECIMAL(30, 8)), 2) END AS DECIMAL(15, 2)) AS attributable_deaths
    FROM resolved
),
star AS (
    SELECT f.pair, f.fact_id, c.country_code, c.country_name, s.sex_code, s.sex_name, a.age_group_code,
           y.year, f.total_deaths, f.attributable_deaths
    FROM facts f
    JOIN dim_country c ON c.country_id = f.country_id
    JOIN dim_sex s ON s.sex_id = f.sex_id
    JOIN dim_age_group a ON a.age_group_id = f.age_group_id
    JOIN dim_year y ON y.year_id = f.year_id
)
, banded AS (
    SELECT pair, country_code, sex_code, year, age_group_code,
           CAST(SUM(total_deaths) AS DECIMAL(25, 2)) AS total_deaths,
           CAST(SUM(attributable_deaths) AS DECIMAL(25, 2)) AS attributable_deaths
    FROM star WHERE age_group_code <> 'ALL'
    GROUP BY pair, country_code, sex_code, year, age_group_code
)
SELECT pair, country_code, sex_code, year, age_group_code, total_deaths, attributable_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(CAST(SUM(total_deaths) OVER w AS DOUBLE), 0) AS total_share,
       CAST(attributable_deaths AS DOUBLE) / NULLIF(CAST(SUM(attributable_deaths) OVER w AS DOUBLE), 0) AS attributable_share
FROM banded
WINDOW w AS (PARTITION BY pair, country_code, sex_code, year)
