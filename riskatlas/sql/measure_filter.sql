-- measure_filter: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, cause_id, risk_id, year, value FROM risk_deaths WHERE measure_id = '1' AND metric_id = '1'
