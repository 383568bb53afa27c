-- The rows of a run's four exclusion logs, by the columns that identify a record.
SELECT $as_of AS run_date, * FROM (
    SELECT 'excluded_orphan_alerts' AS log_name, rule_id, account_id, transaction_id, NULL AS entity_name_standardized
    FROM excluded_orphan_alerts
    UNION ALL SELECT 'excluded_orphan_transactions', NULL, account_id, transaction_id, NULL
    FROM excluded_orphan_transactions
    UNION ALL SELECT 'excluded_duplicate_accounts', NULL, account_id, NULL, NULL FROM excluded_duplicate_accounts
    UNION ALL SELECT 'excluded_watchlist_entities', NULL, NULL, NULL, entity_name_standardized
    FROM excluded_watchlist_entities)
