SELECT account_id, customer_id_resolved,
       lower(trim(account_type, ' ')) AS account_type,
       day AS open_date,
       (r.open_date IS NULL) <> (day IS NULL) AS is_open_date_unparseable,
       CAST($as_of - day AS INT) AS account_age_days,
       account_age_days < 90 AS is_new_account_flag,
       lower(trim(status, ' ')) AS status,
       load_timestamp
FROM raw_account r
JOIN (SELECT customer_id, min(customer_id_resolved) AS customer_id_resolved FROM customer_entity_map GROUP BY 1)
    USING (customer_id)
LEFT JOIN date_spellings ON spelling = r.open_date
