WITH band AS MATERIALIZED (
    SELECT rule_id, CAST(window_hrs AS BIGINT) AS window_hrs, min_count, customer_id, account_id, transaction_id,
           amount_usd, transaction_timestamp AS happened, load_timestamp
    FROM rule_editions JOIN typed_postings ON amount_usd BETWEEN min_amt AND max_amt JOIN dim_account USING (account_id)
    WHERE edition = 'current' AND rule_type = 'structuring' AND rule_editions.status = 'usable' AND direction = 'debit'
), per_account AS (
    SELECT rule_id, customer_id, ends.happened, count(*) AS debits, sum(amount_usd) AS amount
    FROM (SELECT DISTINCT rule_id, customer_id, happened FROM band) ends JOIN band USING (rule_id, customer_id)
    WHERE band.happened BETWEEN ends.happened - to_hours(window_hrs) AND ends.happened
    GROUP BY rule_id, customer_id, ends.happened, account_id
), windows AS (
    SELECT rule_id, customer_id, happened, CAST(sum(debits) AS BIGINT) AS cluster_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS cluster_amount, count(*) AS account_count,
           max(debits) AS max_per_account
    FROM per_account GROUP BY ALL
)
SELECT DISTINCT ON (rule_id, customer_id) rule_id, customer_id, account_id, transaction_id, happened AS alert_date,
       cluster_count, cluster_amount, account_count, max_per_account
FROM band JOIN windows USING (rule_id, customer_id, happened)
WHERE cluster_count >= min_count AND account_count >= 2
ORDER BY happened DESC, transaction_id, load_timestamp
