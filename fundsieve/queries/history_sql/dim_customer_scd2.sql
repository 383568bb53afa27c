-- A first version without a rating never ends. Otherwise the rating in force is the last known one.
WITH openings AS (
    SELECT * FROM quarterly_customers
    WINDOW runs AS (PARTITION BY customer_id ORDER BY effective_date)
    QUALIFY row_number() OVER runs = 1
        OR first_value(risk_rating) OVER runs IS NOT NULL AND risk_rating <> lag(risk_rating IGNORE NULLS) OVER runs
)
SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS end_date,
       end_date IS NULL AS is_current
FROM openings
