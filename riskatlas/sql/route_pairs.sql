-- route_pairs: the expected result, in DuckDB SQL over the delivered tables.
SELECT DISTINCT id, pair, risk_id, cause_id FROM (SELECT id, CASE WHEN risk_id = '99' AND cause_id = '426' THEN 'smoking_lung_cancer' WHEN risk_id = '108' AND cause_id IN ('493', '498') THEN 'bmi_cardiovascular' WHEN risk_id = '85' AND cause_id IN ('509', '322') THEN 'pollution_respiratory' WHEN risk_id = '102' AND cause_id = '521' THEN 'alcohol_cirrhosis' END AS pair, risk_id, cause_id FROM risk_deaths) WHERE pair IS NOT NULL
