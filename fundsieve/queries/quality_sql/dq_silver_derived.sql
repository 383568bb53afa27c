WITH counted AS (
    SELECT count(*) - count(rolling_7day_txn_sum) AS no_sum, count(*) - count(txn_count_velocity_7day) AS no_count,
           count(*) - count(days_since_last_txn) AS no_gap, count(DISTINCT account_id) AS accounts,
           count(*) FILTER (is_high_risk_counterparty_country) AS risky,
           (20000 * risky + count(*)) // nullif(2 * count(*), 0) / 100 AS pct
    FROM silver_transactions
)
SELECT 'high_risk_counterparty_country_flag_not_universally_true' AS check_name,
       if(pct = 0, 'FAIL', if(pct < 95, 'PASS', 'WARN')) AS check_result, pct AS actual_value
FROM counted
UNION ALL SELECT 'high_risk_counterparty_country_flag_fires', if(risky > 0, 'PASS', 'FAIL'), risky FROM counted
UNION ALL SELECT 'rolling_7day_txn_sum_unexpected_nulls', if(no_sum = 0, 'PASS', 'FAIL'), no_sum FROM counted
UNION ALL SELECT 'txn_count_velocity_7day_unexpected_nulls', if(no_count = 0, 'PASS', 'FAIL'), no_count FROM counted
UNION ALL SELECT 'days_since_last_txn_null_count_matches_distinct_accounts',
                 if(no_gap = accounts, 'PASS', 'FAIL'), no_gap FROM counted
