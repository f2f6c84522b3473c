-- attribution_from_registry: the expected result, in DuckDB SQL over the delivered tables.
WITH registry_rolled AS (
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
)
SELECT * FROM attribution_from_registry
