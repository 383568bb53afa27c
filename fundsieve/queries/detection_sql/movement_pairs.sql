-- Every pair of a credit and a debit under each rapid-movement rule.
WITH credits AS MATERIALIZED (
    SELECT DISTINCT edition, rule_id, account_id, transaction_id, transaction_timestamp, load_timestamp, amount_usd,
           transaction_timestamp + to_days(CAST(window_days AS INT)) AS deadline,
           CAST(min_pct_outbound AS DECIMAL(19, 9)) * amount_usd AS least_debit
    FROM rule_editions JOIN transactions_typed ON amount_usd >= min_amt
    WHERE rule_type = 'rapid_movement' AND status = 'usable' AND direction = 'credit'
), debits AS MATERIALIZED (
    SELECT DISTINCT * FROM transactions_typed
    WHERE direction = 'debit' AND amount_usd >= (SELECT min(least_debit) FROM credits)
)
SELECT edition, rule_id, d.account_id, d.transaction_id, d.transaction_timestamp AS happened, d.load_timestamp,
       d.amount_usd AS outbound_amount, c.transaction_id AS credit_id, c.transaction_timestamp AS credited,
       c.load_timestamp AS credit_loaded, c.amount_usd AS inbound_amount
FROM credits c
JOIN debits d ON d.account_id = c.account_id AND d.amount_usd >= least_debit
    AND d.transaction_timestamp > c.transaction_timestamp AND d.transaction_timestamp <= deadline
