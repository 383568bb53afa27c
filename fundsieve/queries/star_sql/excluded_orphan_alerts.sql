SELECT * FROM rule_engine ANTI JOIN dim_account USING (account_id)
