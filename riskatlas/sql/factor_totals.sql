-- factor_totals: the expected result, in DuckDB SQL over the delivered tables.
SELECT year_id, gender_id, faktor_id, SUM(value_pct) AS total_pct
FROM factor_shares WHERE gender_id IN (1, 2) AND value_pct > 0
GROUP BY year_id, gender_id, faktor_id
