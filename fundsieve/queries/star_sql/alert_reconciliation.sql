SELECT CASE WHEN alert_id IN (SELECT alert_key FROM fact_alerts) THEN 'loaded'
            WHEN customer_id IS NULL THEN 'orphan_account'
            WHEN alert_date IS NULL THEN 'no_timestamp'
            WHEN alert_date IN (SELECT full_date FROM calendar_days) THEN 'decided_outside_calendar'
            ELSE 'outside_calendar'
       END AS outcome,
       count(*) AS alert_count, count(*) FILTER (disposition = 'sar_filed') AS sar_count
FROM described_alerts
GROUP BY 1
