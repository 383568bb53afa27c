SELECT 'customer_entity_map' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count,
       0 AS flagged_rows
FROM customer_entity_map
UNION ALL
SELECT 'silver_customer', count(*), count(DISTINCT customer_id_resolved),
       count(*) FILTER (is_dob_unparseable OR is_pep_flag_unparseable)
FROM silver_customer
UNION ALL
SELECT 'silver_account', count(*), count(DISTINCT account_id), count(*) FILTER (is_open_date_unparseable)
FROM silver_account
UNION ALL
SELECT 'silver_watchlist', count(*), count(DISTINCT watchlist_id), 0 FROM silver_watchlist
UNION ALL
SELECT 'high_risk_countries', count(*), count(country), 0 FROM high_risk_countries
UNION ALL
SELECT 'silver_transactions', count(*), count(DISTINCT transaction_id),
       count(*) FILTER (is_amount_unparseable OR is_txn_timestamp_unparseable)
FROM silver_transactions
