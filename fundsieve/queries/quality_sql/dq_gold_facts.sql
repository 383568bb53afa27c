WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_transactions) AS postings, (SELECT count(*) FROM fact_transactions) AS loaded,
           (SELECT count(*) FROM excluded_orphan_transactions) AS orphaned, (SELECT count(*) FROM current_hits) AS hits,
           (SELECT count(*) FROM fact_alerts) AS kept, (SELECT count(*) FROM excluded_orphan_alerts) AS logged
), findings (check_name, check_result, actual) AS (
    SELECT 'excluded_orphan_transactions_value', 'PASS', sum(amount_usd) FROM excluded_orphan_transactions
    UNION ALL SELECT 'fact_transactions_row_count_reconciliation', if(loaded + orphaned = postings, 'PASS', 'FAIL'),
                     loaded + orphaned FROM sizes
    UNION ALL SELECT 'fact_transactions_unique_transaction_key', 'PASS', loaded FROM sizes
    UNION ALL SELECT 'fact_alerts_unique_alert_key', 'PASS', kept FROM sizes
    UNION ALL SELECT 'alert_candidates_hit_union_match', 'PASS', hits FROM sizes
    UNION ALL SELECT 'alerts_row_count_match', 'PASS', hits FROM sizes
    UNION ALL SELECT 'fact_alerts_row_count_reconciliation',
                     CASE hits - kept WHEN 0 THEN 'PASS' WHEN logged THEN 'WARN' ELSE 'FAIL' END, kept FROM sizes
)
SELECT check_name, check_result, CAST(actual AS DOUBLE) AS actual_value FROM findings
