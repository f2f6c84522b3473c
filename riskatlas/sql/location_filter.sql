-- location_filter: the expected result, in DuckDB SQL over the delivered tables.
SELECT location_name, cause_name, year, val FROM labelled_estimates WHERE lower(location_name) LIKE '%swiss%'
