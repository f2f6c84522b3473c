-- positive_filter: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, death_cases FROM registry_deaths WHERE death_cases > 0
