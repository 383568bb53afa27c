SELECT rule_id, account_id, transaction_id, alert_date, a.customer_id,
       past.effective_date AS version_effective_date, past.risk_rating AS rating_at_alert,
       today.risk_rating AS current_rating
FROM described_alerts a
JOIN dim_customer_scd2 today ON today.customer_id = a.customer_id AND today.is_current
LEFT JOIN dim_customer_scd2 past ON past.customer_id = a.customer_id
    AND past.effective_date <= alert_date AND alert_date < coalesce(past.end_date, DATE 'infinity')
