WITH debits AS (
    SELECT * FROM clustered_debits WHERE edition = 'current'
), completions AS (
    -- The loads by which a debit and enough debits of its window were there.
    SELECT own.rule_id, own.account_id, greatest(own.load_timestamp, near.load_timestamp) AS complete_at
    FROM (SELECT DISTINCT * FROM debits) own
    JOIN debits near ON near.rule_id = own.rule_id AND near.account_id = own.account_id
        AND near.happened BETWEEN own.happened - to_hours(own.window_hrs) AND own.happened
    QUALIFY own.min_count <= count(*) OVER (
        PARTITION BY own.rule_id, own.transaction_id, own.load_timestamp ORDER BY near.load_timestamp)
)
SELECT h.*, min(complete_at) AS first_detected_at
FROM structuring_hits h JOIN completions USING (rule_id, account_id)
GROUP BY ALL
