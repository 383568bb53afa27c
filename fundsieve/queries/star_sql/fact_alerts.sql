SELECT alert_id AS alert_key, rule_id, account_id, transaction_id, date_key, disposition_date_key, country,
       risk_score, is_sar AS alert_to_sar_flag, days_taken > 30 AS is_sla_overdue_flag,
       days_taken AS time_to_disposition_days
FROM loaded_alerts
