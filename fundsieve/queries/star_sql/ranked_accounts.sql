-- Each account record's place among the records of its id.
SELECT *,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY open_date DESC, customer_id_resolved, load_timestamp DESC, account_type, status)
           AS place
FROM silver_account
