-- The hits of all rules of each edition, each with the load of its own row.
(SELECT DISTINCT ON (edition, rule_id, account_id)
        edition, rule_id, account_id, transaction_id, happened, load_timestamp, cluster_count
 FROM clustered_debits
 WHERE cluster_count >= min_count
 ORDER BY happened DESC, transaction_id, load_timestamp)
UNION ALL BY NAME
(SELECT DISTINCT ON (edition, rule_id, account_id)
        edition, rule_id, account_id, transaction_id, happened, load_timestamp, inbound_amount, outbound_amount
 FROM movement_pairs
 ORDER BY happened, transaction_id, load_timestamp, inbound_amount)
UNION ALL BY NAME
(SELECT DISTINCT ON (edition, rule_id, account_id, transaction_id)
        edition, rule_id, account_id, transaction_id, transaction_timestamp AS happened, load_timestamp
 FROM rule_editions JOIN transactions_typed ON amount_usd >= min_amt
 WHERE status = 'usable' AND (
     rule_type = 'ctr_threshold'
     OR rule_type = 'high_risk_country' AND counterparty_country_standardized IN (FROM high_risk_countries))
 ORDER BY load_timestamp)
