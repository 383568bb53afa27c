WITH month_end_alerts AS (SELECT * FROM loaded_alerts WHERE day(alert_date + 1) = 1)
SELECT DISTINCT customer_id, date_key, CAST(customer_base_risk_score AS DECIMAL(5, 2)) AS customer_risk_score,
       (SELECT count(*) FROM month_end_alerts past
        WHERE past.customer_id = own.customer_id AND past.date_key <= own.date_key AND past.is_sar)
           AS cumulative_sar_count
FROM month_end_alerts own JOIN customer_base_risk ON customer_id_resolved = customer_id
