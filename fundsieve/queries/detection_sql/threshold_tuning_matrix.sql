WITH trials AS (
    SELECT rule_id, rule_type, unnest([50, 75, 100, 125, 150, 200]) AS threshold_pct,
           CAST(CAST(min_amt AS BIGINT) * threshold_pct * 0.01 AS DECIMAL(28, 2)) AS trial_amount
    FROM rule_editions
    WHERE edition = 'current' AND status = 'usable' AND rule_type IN ('ctr_threshold', 'high_risk_country')
), found AS (
    SELECT DISTINCT rule_id, threshold_pct, account_id, transaction_id
    FROM trials JOIN transactions_typed ON amount_usd >= trial_amount
    WHERE rule_type = 'ctr_threshold' OR counterparty_country_standardized IN (FROM high_risk_countries)
)
SELECT rule_id, threshold_pct, trial_amount, count(transaction_id) AS hit_count,
       count(DISTINCT account_id) AS account_count, count(disposition) AS decided_count,
       count(*) FILTER (disposition = 'false_positive') AS false_positive_count,
       count(*) FILTER (disposition = 'sar_filed') AS sar_count
FROM trials LEFT JOIN found USING (rule_id, threshold_pct) LEFT JOIN latest_reviews USING (transaction_id)
GROUP BY ALL
