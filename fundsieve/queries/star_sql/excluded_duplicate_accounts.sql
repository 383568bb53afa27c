SELECT account_id, customer_id_resolved, account_type, status FROM ranked_accounts WHERE place > 1
