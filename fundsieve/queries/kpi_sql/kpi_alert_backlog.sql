SELECT full_date AS month_end, count(*) AS waiting_alerts,
       count(*) FILTER (full_date - alert_date > 30) AS overdue_alerts,
       CAST(full_date - min(alert_date) AS INT) AS longest_wait_days
FROM calendar_days
JOIN alert_dispositions ON alert_date <= full_date AND full_date < coalesce(disposition_date, DATE 'infinity')
WHERE day(full_date + 1) = 1 AND full_date <= $as_of
GROUP BY full_date
