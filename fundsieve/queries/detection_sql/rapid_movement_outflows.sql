WITH pairs AS (
    SELECT * FROM movement_pairs
    WHERE edition = 'current'
    QUALIFY load_timestamp = min(load_timestamp) OVER (PARTITION BY rule_id, account_id, transaction_id)
)
SELECT rule_id, account_id, transaction_id, happened AS alert_date, outbound_amount,
       count(DISTINCT credit_id) AS credit_count,
       first(credit_id ORDER BY credited DESC, credit_id, credit_loaded) AS inbound_transaction_id,
       first(inbound_amount ORDER BY credited DESC, credit_id, credit_loaded) AS inbound_amount
FROM pairs
GROUP BY ALL
