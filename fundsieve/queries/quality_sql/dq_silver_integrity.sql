WITH findings (check_name, offenders) AS (
    SELECT 'accounts_orphaned_customers', count(*) FROM excluded_orphan_accounts
    UNION ALL SELECT 'transactions_orphaned_accounts', count(*)
              FROM raw_transactions ANTI JOIN silver_account USING (account_id)
    UNION ALL SELECT 'duplicate_transaction_ids', count(*) FILTER (copies > 1)
              FROM (SELECT count(*) AS copies FROM raw_transactions GROUP BY transaction_id)
    UNION ALL SELECT 'duplicate_account_ids', count(*) FROM ranked_accounts WHERE place = 2
)
SELECT check_name, if(offenders = 0, 'PASS', 'FAIL') AS check_result, CAST(offenders AS DOUBLE) AS actual_value
FROM findings
