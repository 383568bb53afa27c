SELECT DISTINCT ON (transaction_key) * EXCLUDE (load_timestamp)
FROM fact_candidates SEMI JOIN calendar_days USING (date_key)
ORDER BY load_timestamp
