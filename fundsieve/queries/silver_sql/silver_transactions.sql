SELECT t.*,
       CAST(transaction_timestamp AS DATE) AS transaction_date,
       CAST(sum(amount_usd) OVER last_week AS DECIMAL(28, 2)) AS rolling_7day_txn_sum,
       count(*) OVER last_week AS txn_count_velocity_7day,
       CAST(transaction_date - lag(transaction_date) OVER in_order AS INT) AS days_since_last_txn,
       coalesce(counterparty_country_standardized IN (FROM high_risk_countries), false)
           AS is_high_risk_counterparty_country
FROM transactions_typed t
WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id, load_timestamp),
       last_week AS (PARTITION BY account_id ORDER BY transaction_timestamp RANGE INTERVAL 168 HOUR PRECEDING)
