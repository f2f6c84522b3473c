-- source_quality_profile: the expected result, in DuckDB SQL over the delivered tables.
SELECT 'cause_deaths' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id, measure_id, sex_id, age_id, cause_id, metric_id, year, value, upper, lower, unit FROM cause_deaths)) AS repeated FROM cause_deaths
UNION ALL SELECT 'risk_deaths' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id, measure_id, sex_id, age_id, cause_id, risk_id, metric_id, year, value, upper, lower, unit FROM risk_deaths)) AS repeated FROM risk_deaths
UNION ALL SELECT 'death_rates' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN rate < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT table_name, country, sex, year, rate FROM death_rates)) AS repeated FROM death_rates
UNION ALL SELECT 'population_counts' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT country, sex, age_group, year, value FROM population_counts)) AS repeated FROM population_counts
UNION ALL SELECT 'exposure_values' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT table_name, country, sex, age_group, year, value FROM exposure_values)) AS repeated FROM exposure_values
UNION ALL SELECT 'registry_deaths' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN death_cases IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN death_cases < 0 THEN 1 ELSE 0 END) AS negative_measure, CAST(NULL AS BIGINT) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id, year_id, disease_id, region_id, gender_id, total_cases, death_cases FROM registry_deaths)) AS repeated FROM registry_deaths
UNION ALL SELECT 'factor_shares' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN value_pct IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN value_pct < 0 THEN 1 ELSE 0 END) AS negative_measure, CAST(NULL AS BIGINT) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT country_region, year_id, gender_id, faktor_id, hfa_code, name, value_pct FROM factor_shares)) AS repeated FROM factor_shares
UNION ALL SELECT 'labelled_estimates' AS table_name, COUNT(*) AS rows, SUM(CASE WHEN val IS NULL THEN 1 ELSE 0 END) AS null_measure, SUM(CASE WHEN val < 0 THEN 1 ELSE 0 END) AS negative_measure, SUM(CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 1 ELSE 0 END) AS outside_window, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT source_file, location_name, measure_name, metric_name, sex_name, age_name, cause_name, rei_name, rei_id, year, val FROM labelled_estimates)) AS repeated FROM labelled_estimates
