WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_customer) AS bronze_raw_customer,
           (SELECT count(*) FROM raw_account) AS bronze_raw_account,
           (SELECT count(*) FROM raw_transactions) AS bronze_raw_transactions,
           (SELECT count(*) FROM raw_watchlist) AS bronze_raw_watchlist,
           (SELECT count(*) FROM raw_rule) AS bronze_raw_rule,
           (SELECT count(*) FROM silver_customer) AS silver_customer,
           (SELECT count(*) FROM silver_account) AS silver_account,
           (SELECT count(*) FROM silver_transactions) AS silver_transactions,
           (SELECT count(*) FROM silver_watchlist) AS silver_watchlist,
           (SELECT count(*) FROM customer_entity_map) AS silver_customer_entity_map,
           (SELECT count(*) FROM high_risk_countries) AS silver_tmp_high_risk_countries
), findings (check_name, actual, holds) AS (
    SELECT label || '_not_empty', size, size > 0 FROM (UNPIVOT sizes ON * INTO NAME label VALUE size)
    UNION ALL SELECT 'transaction_row_count_match', silver_transactions AS n, n = bronze_raw_transactions FROM sizes
    UNION ALL SELECT 'watchlist_row_count_match', silver_watchlist AS n, n = bronze_raw_watchlist FROM sizes
    UNION ALL SELECT 'customer_entity_map_row_count_match', silver_customer_entity_map AS n, n = bronze_raw_customer
              FROM sizes
    UNION ALL SELECT 'customer_dedup_delta', bronze_raw_customer - silver_customer AS n,
                     n >= 0 AND silver_customer = (SELECT count(DISTINCT customer_id_resolved) FROM customer_entity_map)
              FROM sizes
    UNION ALL SELECT 'account_row_count_reconciliation', silver_account + orphans AS n, n = bronze_raw_account
              FROM (SELECT *, (SELECT count(*) FROM excluded_orphan_accounts) AS orphans FROM sizes)
)
SELECT check_name, if(holds, 'PASS', 'FAIL') AS check_result, CAST(actual AS DOUBLE) AS actual_value FROM findings
