-- duplicate_source_rows: the expected result, in DuckDB SQL over the delivered tables.
SELECT 'cause_deaths' AS table_name, id, COUNT(*) AS copies FROM cause_deaths GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'risk_deaths', id, COUNT(*) FROM risk_deaths GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'registry_deaths', id, COUNT(*) FROM registry_deaths GROUP BY id HAVING COUNT(*) > 1
