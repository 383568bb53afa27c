SELECT rule_id, account_id, transaction_id, customer_id,
       coalesce(customer_base_risk_score, 0) AS customer_base_risk_score
FROM (FROM ctr_threshold_hits UNION ALL FROM high_risk_country_hits)
LEFT JOIN dim_account USING (account_id)
LEFT JOIN customer_base_risk ON customer_id_resolved = customer_id
