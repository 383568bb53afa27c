WITH shares (check_name, flagged, total, passes_to, warns_to) AS (
    SELECT 'transactions_amount_unparseable_pct', count(*) FILTER (is_amount_unparseable), count(*), 1, 5
    FROM transactions_typed
    UNION ALL
    SELECT 'transactions_timestamp_unparseable_pct', count(*) FILTER (is_txn_timestamp_unparseable), count(*), 1, 5
    FROM transactions_typed
    UNION ALL
    SELECT 'customer_dob_unparseable_pct', count(*) FILTER (is_dob_unparseable), count(*), 1, 5
    FROM silver_customer
    UNION ALL
    SELECT 'customer_pep_flag_unparseable_pct', count(*) FILTER (is_pep_flag_unparseable), count(*), 1, 5
    FROM silver_customer
    UNION ALL
    SELECT 'account_open_date_unparseable_pct', count(*) FILTER (is_open_date_unparseable), count(*), 1, 5
    FROM silver_account
    UNION ALL
    SELECT 'customer_missing_business_type_pct', count(*) FILTER (is_business_type_missing), count(*), 10, NULL
    FROM silver_customer
    UNION ALL
    SELECT 'customer_ssn_id_format_invalid_pct', count(*) FILTER (NOT is_id_format_valid), count(*), 1, 10
    FROM silver_customer
)
SELECT check_name,
       if(pct <= passes_to, 'PASS', if(warns_to IS NULL OR pct <= warns_to, 'WARN', 'FAIL')) AS check_result,
       pct AS actual_value
FROM (SELECT *, (20000 * flagged + total) // nullif(2 * total, 0) / 100 AS pct FROM shares)
UNION ALL
SELECT 'transactions_amount_null_after_cast', if(count(*) = 0, 'PASS', 'FAIL'), count(*)
FROM raw_transactions
WHERE amount IS NULL
