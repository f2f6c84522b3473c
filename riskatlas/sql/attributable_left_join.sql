-- attributable_left_join: the expected result, in DuckDB SQL over the delivered tables.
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
)
SELECT * FROM cause_join
