SELECT * EXCLUDE (load_timestamp, outcome) FROM transaction_outcomes WHERE outcome = 'orphan_account'
