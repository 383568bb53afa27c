SELECT account_id, customer_id_resolved AS customer_id, account_type, is_new_account_flag, status
FROM ranked_accounts
WHERE place = 1
