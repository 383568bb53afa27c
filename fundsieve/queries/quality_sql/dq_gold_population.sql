WITH sizes (label, size) AS (
    SELECT 'gold_' || table_name, row_count FROM star_schema_build WHERE NOT starts_with(table_name, 'excluded')
    UNION ALL SELECT 'silver_transactions_source', count(*) FROM silver_transactions
    UNION ALL SELECT 'silver_account_source', count(*) FROM silver_account
    UNION ALL SELECT 'silver_customer_source', count(*) FROM silver_customer
    UNION ALL SELECT 'silver_watchlist_source', count(*) FROM silver_watchlist
    UNION ALL SELECT 'gold_alert_candidates', count(*) FROM rule_engine
    UNION ALL SELECT 'gold_alerts', count(*) FROM alert_dispositions
    UNION ALL SELECT 'gold_tmp_structuring_hits', count(*) FROM structuring_hits
    UNION ALL SELECT 'gold_tmp_rapid_movement_hits', count(*) FROM rapid_movement_hits
    UNION ALL SELECT 'gold_tmp_high_risk_country_hits', count(*) FROM high_risk_country_hits
    UNION ALL SELECT 'gold_tmp_ctr_hits', count(*) FROM ctr_threshold_hits
)
SELECT label || '_not_empty' AS check_name, if(size > 0, 'PASS', 'FAIL') AS check_result,
       CAST(size AS DOUBLE) AS actual_value
FROM sizes
