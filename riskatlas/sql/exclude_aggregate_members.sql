-- exclude_aggregate_members: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, gender_id, disease_id, death_cases FROM registry_deaths WHERE gender_id IN (1, 2)
