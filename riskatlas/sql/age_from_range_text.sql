-- age_from_range_text: the expected result, in DuckDB SQL over the delivered tables.
SELECT age_group,
       CASE WHEN a IS NULL THEN NULL WHEN a < 15 THEN '0-14' WHEN a < 50 THEN '15-49' WHEN a < 70 THEN '50-69' ELSE '70+' END AS age_group_code
FROM (
    SELECT age_group, TRY_CAST(NULLIF(regexp_extract(upper(trim(age_group)), '^([0-9]+)-[0-9]+', 1), '') AS BIGINT) AS a
    FROM (SELECT DISTINCT age_group FROM population_counts)
)
