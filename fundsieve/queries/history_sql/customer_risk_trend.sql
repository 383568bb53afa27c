WITH months AS (
    SELECT customer_id_resolved, customer_base_risk_score,
           unnest((SELECT list(date_key) FROM calendar_days WHERE day(full_date + 1) = 1 AND full_date <= $as_of))
               AS month_end
    FROM customer_base_risk
)
SELECT customer_id_resolved AS customer_id, month_end AS date_key,
       CAST(customer_base_risk_score AS DECIMAL(5, 2)) AS customer_risk_score,
       count(*) FILTER (a.date_key // 100 = month_end // 100) AS alert_count,
       count(alert_id) AS cumulative_alert_count, count(*) FILTER (is_sar) AS cumulative_sar_count
FROM months LEFT JOIN loaded_alerts a ON a.customer_id = customer_id_resolved AND a.date_key <= month_end
GROUP BY 1, 2, 3
