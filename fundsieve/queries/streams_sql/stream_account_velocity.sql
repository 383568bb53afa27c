SELECT DISTINCT ON (account_id)
       account_id, transaction_timestamp AS last_transaction_at, rolling_7day_txn_sum, txn_count_velocity_7day,
       count(*) OVER (PARTITION BY account_id) AS total_rows
FROM silver_transactions
WHERE transaction_timestamp IS NOT NULL
ORDER BY transaction_timestamp DESC
