-- Each alert with its score, owner, country and decision.
WITH own_rows AS (
    SELECT DISTINCT transaction_id, load_timestamp, txn_count_velocity_7day AS velocity,
           counterparty_country_standardized AS country
    FROM silver_transactions
)
SELECT sha256(concat_ws(':', length(rule_id), length(account_id), rule_id, account_id, transaction_id)) AS alert_id,
       rule_id, account_id, transaction_id, CAST(alert_date AS DATE) AS alert_date,
       CAST(least(severity + 0.2 * ifnull(customer_base_risk_score, 0) + 2 * velocity, 100) AS DECIMAL(12, 1))
           AS risk_score,
       disposition, disposition_date, customer_id, country
FROM current_hits
JOIN own_rows USING (transaction_id, load_timestamp)
LEFT JOIN dim_account USING (account_id)
LEFT JOIN customer_base_risk ON customer_id_resolved = customer_id
LEFT JOIN latest_reviews USING (transaction_id)
