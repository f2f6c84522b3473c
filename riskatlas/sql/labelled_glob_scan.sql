-- labelled_glob_scan: the expected result, in DuckDB SQL over the delivered tables.
SELECT source_file, location_name, measure_name, sex_name, age_name, cause_name, rei_id, year, val
FROM labelled_estimates WHERE source_file IN (SELECT source_file FROM labelled_estimates GROUP BY source_file HAVING COUNT(rei_id) > 0)
