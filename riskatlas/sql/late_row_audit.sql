-- late_row_audit: the expected result, in DuckDB SQL over the delivered tables.
SELECT 'cause_deaths' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(value, 0.0)) AS measure_total FROM cause_deaths WHERE NOT (year BETWEEN 2014 AND 2023) GROUP BY year
UNION ALL SELECT 'risk_deaths' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(value, 0.0)) AS measure_total FROM risk_deaths WHERE NOT (year BETWEEN 2014 AND 2023) GROUP BY year
UNION ALL SELECT 'death_rates' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(rate, 0.0)) AS measure_total FROM death_rates WHERE NOT (year BETWEEN 2013 AND 2023) GROUP BY year
UNION ALL SELECT 'population_counts' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(value, 0.0)) AS measure_total FROM population_counts WHERE NOT (year BETWEEN 2013 AND 2023) GROUP BY year
UNION ALL SELECT 'exposure_values' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(value, 0.0)) AS measure_total FROM exposure_values WHERE NOT (year BETWEEN 2013 AND 2023) GROUP BY year
UNION ALL SELECT 'labelled_estimates' AS table_name, year, COUNT(*) AS rows, SUM(COALESCE(val, 0.0)) AS measure_total FROM labelled_estimates WHERE NOT (year BETWEEN 2013 AND 2023) GROUP BY year
