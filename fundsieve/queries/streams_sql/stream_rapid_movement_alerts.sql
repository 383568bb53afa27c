SELECT rule_id, account_id, transaction_id, min(greatest(load_timestamp, credit_loaded)) AS first_detected_at
FROM movement_pairs
WHERE edition = 'current'
GROUP BY ALL
