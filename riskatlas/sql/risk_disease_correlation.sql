-- risk_disease_correlation: the expected result, in DuckDB SQL over the delivered tables.
WITH tables(exposure_table, rate_table, pair) AS (
    VALUES ('lm_tobaco', 'dm_lung_cancer_sdr', 'smoking_lung_cancer'),
           ('em_air_polution', 'dm_chronic_lover_respiratory_sdr', 'pollution_respiratory'),
           ('lm_alcohol_use_disorders', 'dm_liver_disiasee_sdr', 'alcohol_cirrhosis')
),
exposed AS (
    SELECT t.pair, e.country, CASE WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' END AS sex_code, e.year, AVG(e.value) AS exposure
    FROM exposure_values e JOIN tables t ON t.exposure_table = e.table_name
    WHERE e.value IS NOT NULL AND e.year BETWEEN 2013 AND 2023 GROUP BY ALL
),
rated AS (
    SELECT t.pair, r.country, CASE WHEN upper(sex) LIKE '%FEMALE%' THEN 'F' WHEN upper(sex) LIKE '%MALE%' THEN 'M' END AS sex_code, r.year, arg_max(r.rate, r.line_no) AS rate
    FROM death_rates r JOIN tables t ON t.rate_table = r.table_name
    WHERE r.rate IS NOT NULL AND r.year BETWEEN 2013 AND 2023 GROUP BY ALL
)
SELECT e.pair, e.sex_code, COUNT(*) AS points,
       CASE WHEN COUNT(*) >= 3 AND MIN(exposure) < MAX(exposure) AND MIN(rate) < MAX(rate)
            THEN corr(exposure, rate) END AS correlation
FROM exposed e JOIN rated r ON r.pair = e.pair AND r.country = e.country AND r.sex_code = e.sex_code AND r.year = e.year
GROUP BY e.pair, e.sex_code
