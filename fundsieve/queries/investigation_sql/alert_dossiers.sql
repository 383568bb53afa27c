WITH activity AS (
    SELECT customer_id, full_date, f.*, country IN (SELECT * FROM high_risk_countries) AS is_high_risk
    FROM fact_transactions f JOIN dim_account USING (account_id) JOIN calendar_days USING (date_key)
), alert_days AS (
    SELECT DISTINCT customer_id, alert_date FROM loaded_alerts
), recent AS (
    SELECT d.*, count(transaction_key) AS transaction_count, count(DISTINCT country) AS country_count,
           ifnull(sum(amount_usd) FILTER (direction = 'credit'), 0)::DECIMAL(28, 2) AS credit_total,
           ifnull(sum(amount_usd) FILTER (direction = 'debit'), 0)::DECIMAL(28, 2) AS debit_total,
           ifnull(sum(amount_usd) FILTER (channel = 'CASH'), 0)::DECIMAL(28, 2) AS cash_total,
           ifnull(sum(amount_usd) FILTER (is_high_risk), 0)::DECIMAL(28, 2) AS high_risk_total
    FROM alert_days d
    LEFT JOIN activity a ON a.customer_id = d.customer_id AND full_date BETWEEN alert_date - 89 AND alert_date
    GROUP BY ALL
), earlier AS (
    SELECT d.*, count(alert_id) AS prior_alerts,
           count(*) FILTER (is_sar AND disposition_date < d.alert_date) AS prior_sars
    FROM alert_days d LEFT JOIN loaded_alerts a ON a.customer_id = d.customer_id AND a.alert_date < d.alert_date
    GROUP BY ALL
)
SELECT rule_id, account_id, transaction_id, customer_id, alert_date, risk_score,
       recent.* EXCLUDE (customer_id, alert_date), prior_alerts, prior_sars
FROM loaded_alerts JOIN recent USING (customer_id, alert_date) JOIN earlier USING (customer_id, alert_date)
