-- labelled_scan: the expected result, in DuckDB SQL over the delivered tables.
SELECT measure_name, metric_name, sex_name, age_name, cause_name, rei_name, year, val
FROM labelled_estimates WHERE source_file = 'total_deaths.csv'
