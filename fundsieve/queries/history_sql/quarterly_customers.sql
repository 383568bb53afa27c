-- Each customer as each of the three quarterly runs sees them.
WITH runs AS (
    SELECT DATE '2025-12-31' AS run_date, * FROM silver_customer_at_20251231
        JOIN customer_base_risk_at_20251231 USING (customer_id_resolved)
    UNION ALL SELECT DATE '2026-03-31', * FROM silver_customer_at_20260331
        JOIN customer_base_risk_at_20260331 USING (customer_id_resolved)
    UNION ALL SELECT $as_of, * FROM silver_customer JOIN customer_base_risk USING (customer_id_resolved)
)
SELECT customer_id_resolved AS customer_id, risk_rating, pep_flag, country_standardized,
       occupation_business_type AS business_type,
       CAST(customer_base_risk_score AS DECIMAL(5, 2)) AS customer_base_risk_score, run_date AS effective_date
FROM runs
