WITH earned (customer_id_resolved, points) AS (
    SELECT customer_id_resolved, 0 FROM silver_customer
    UNION ALL SELECT customer_id_resolved, 30 FROM silver_customer WHERE risk_rating = 'High'
    UNION ALL SELECT customer_id_resolved, 15 FROM silver_customer WHERE risk_rating = 'Medium'
    UNION ALL SELECT customer_id_resolved, 25 FROM silver_customer WHERE pep_flag
    UNION ALL SELECT customer_id_resolved, 20 FROM silver_customer
              JOIN high_risk_countries ON country = country_standardized
    UNION ALL SELECT customer_id_resolved, 15 FROM silver_customer
              WHERE regexp_matches(lower(occupation_business_type), 'restaurant|cash|retail')
    UNION ALL SELECT DISTINCT customer_id_resolved, 10 FROM silver_account WHERE is_new_account_flag
)
SELECT customer_id_resolved, CAST(sum(points) AS INT) AS customer_base_risk_score FROM earned GROUP BY ALL
