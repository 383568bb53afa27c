-- The transaction rows that have a known account, a country and a time, in the shape of the fact.
SELECT transaction_id AS transaction_key, account_id, counterparty_country_standardized AS country,
       CAST(strftime(transaction_timestamp, '%Y%m%d') AS BIGINT) AS date_key, amount_usd, channel, direction,
       transaction_id IN (SELECT h.transaction_id FROM structuring_hits h) AS structuring_flag,
       transaction_id IN (SELECT h.transaction_id FROM rapid_movement_hits h) AS rapid_movement_flag,
       load_timestamp
FROM transactions_typed SEMI JOIN dim_account USING (account_id)
WHERE counterparty_country_standardized IS NOT NULL AND transaction_timestamp IS NOT NULL
