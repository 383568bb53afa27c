-- Timed postings in the amount band of each structuring rule, in either direction.
SELECT edition, rule_id, CAST(window_hrs AS BIGINT) AS window_hrs, min_count,
       account_id, transaction_id, direction, amount_usd, transaction_timestamp AS happened, load_timestamp
FROM rule_editions JOIN transactions_typed ON amount_usd BETWEEN min_amt AND max_amt
WHERE rule_type = 'structuring' AND status = 'usable' AND transaction_timestamp IS NOT NULL
