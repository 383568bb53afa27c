-- The alerts that reach the fact, with everything that is known about them.
SELECT a.*, raised.date_key, closed.date_key AS disposition_date_key,
       coalesce(disposition = 'sar_filed', false) AS is_sar,
       CAST(disposition_date - alert_date AS INT) AS days_taken
FROM described_alerts a
JOIN calendar_days raised ON raised.full_date = alert_date
LEFT JOIN calendar_days closed ON closed.full_date = disposition_date
WHERE customer_id IS NOT NULL AND (disposition_date IS NULL) = (closed.full_date IS NULL)
