SELECT check_name, earlier.check_result AS previous_result, earlier.actual_value AS previous_value,
       later.check_result AS current_result, later.actual_value AS current_value,
       CAST(current_value - previous_value AS DECIMAL(18, 2)) AS value_change,
       strpos('PASS WARN FAIL', current_result) > strpos('PASS WARN FAIL', previous_result) AS worsened
FROM silver_gate_at_20260331 earlier JOIN silver_gate later USING (check_name)
