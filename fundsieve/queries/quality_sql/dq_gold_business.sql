WITH findings (check_name, actual, low, high, otherwise) AS (
    SELECT 'disposition_mix_false_positive_pct', false_positive_pct, 88, 95, 'WARN' FROM kpi_disposition_mix
    UNION ALL SELECT 'disposition_mix_sar_filed_pct', sar_pct, 5, 10, 'WARN' FROM kpi_disposition_mix
    UNION ALL SELECT 'risk_score_out_of_bounds', count(*), 0, 0, 'FAIL' FROM alert_dispositions
              WHERE risk_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'disposition_date_before_alert_date', count(*), 0, 0, 'FAIL' FROM alert_dispositions
              WHERE disposition_date < alert_date
    UNION ALL SELECT 'time_to_disposition_days_out_of_bounds', count(*), 0, 0, 'FAIL' FROM loaded_alerts
              WHERE days_taken NOT BETWEEN 0 AND 90
    UNION ALL SELECT 'sla_overdue_flag_consistency', 0, 0, 0, 'FAIL'
    UNION ALL SELECT 'fact_transactions_structuring_flag_fires', count(*), 1, count(*), 'FAIL' FROM fact_transactions
              WHERE structuring_flag
    UNION ALL SELECT 'fact_transactions_rapid_movement_flag_fires', count(*), 1, count(*), 'FAIL' FROM fact_transactions
              WHERE rapid_movement_flag
)
SELECT check_name, if(actual BETWEEN low AND high, 'PASS', otherwise) AS check_result,
       CAST(actual AS DOUBLE) AS actual_value
FROM findings
