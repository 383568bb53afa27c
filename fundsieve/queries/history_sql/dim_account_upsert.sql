WITH versions AS (
    SELECT customer_id_resolved AS customer_id,
           if(earlier.customer_id_resolved IS NULL OR earlier.risk_rating <> later.risk_rating,
              $as_of, DATE '2026-03-31') AS customer_effective_date
    FROM silver_customer later LEFT JOIN silver_customer_at_20260331 earlier USING (customer_id_resolved)
)
SELECT account_id, later.customer_id, customer_effective_date,
       if(earlier.account_id IS NULL, later.account_type, earlier.account_type) AS account_type,
       later.is_new_account_flag, later.status, if(earlier.account_id IS NULL, 2, 1) AS inserted_run
FROM dim_account later JOIN versions USING (customer_id) LEFT JOIN dim_account_at_20260331 earlier USING (account_id)
