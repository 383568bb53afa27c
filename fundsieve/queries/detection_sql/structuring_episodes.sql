WITH debits AS (
    SELECT * FROM clustered_debits WHERE edition = 'current'
), starts AS (
    SELECT DISTINCT rule_id, account_id, happened AS started_at
    FROM debits own
    WHERE NOT EXISTS (
        SELECT * FROM debits near
        WHERE near.rule_id = own.rule_id AND near.account_id = own.account_id
          AND near.happened < own.happened AND near.happened >= own.happened - to_hours(own.window_hrs))
)
SELECT d.rule_id, d.account_id, started_at, max(happened) AS ended_at, count(*) AS debit_count,
       CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS total_amount, max(cluster_count) AS peak_count
FROM debits d ASOF JOIN starts s ON s.rule_id = d.rule_id AND s.account_id = d.account_id AND happened >= started_at
GROUP BY 1, 2, 3
HAVING bool_or(cluster_count >= min_count)
