WITH openings AS (
    SELECT * FROM quarterly_customers
    QUALIFY json_array(risk_rating, pep_flag, country_standardized, business_type) IS DISTINCT FROM (
        lag(json_array(risk_rating, pep_flag, country_standardized, business_type))
            OVER (PARTITION BY customer_id ORDER BY effective_date))
)
SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS end_date,
       end_date IS NULL AS is_current
FROM openings
