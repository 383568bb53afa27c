SELECT stage, check_result, count(*) AS check_count, string_agg(check_name, ';' ORDER BY check_name) AS check_names
FROM (FROM silver_gate UNION ALL FROM gold_gate)
GROUP BY ALL
