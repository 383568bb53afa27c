WITH earlier AS (
    SELECT DISTINCT account_id, transaction_timestamp,
           rolling_7day_txn_sum AS old_sum, txn_count_velocity_7day AS old_count
    FROM silver_transactions_at_20260331
), later AS (
    SELECT DISTINCT account_id, transaction_timestamp,
           rolling_7day_txn_sum AS new_sum, txn_count_velocity_7day AS new_count
    FROM silver_transactions
)
SELECT account_id, transaction_timestamp, old_sum, new_sum, old_count, new_count
FROM earlier JOIN later USING (account_id, transaction_timestamp)
WHERE new_count > old_count
