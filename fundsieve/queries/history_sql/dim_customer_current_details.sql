-- Each version shows the details of the last run in which it was current.
SELECT DISTINCT ON (v.customer_id, v.effective_date)
       v.customer_id, v.risk_rating, seen.pep_flag, seen.country_standardized, seen.business_type,
       seen.customer_base_risk_score, v.effective_date, end_date, is_current
FROM dim_customer_scd2 v
JOIN quarterly_customers seen ON seen.customer_id = v.customer_id AND (is_current OR seen.effective_date < end_date)
ORDER BY seen.effective_date DESC
