SELECT account_id, transaction_id, watchlist_id,
       count(*) FILTER (list_date <= CAST(transaction_timestamp AS DATE)) > 0 AS already_listed
FROM transactions_typed JOIN silver_watchlist ON entity_name_standardized = upper(counterparty_name)
WHERE counterparty_name <> ''
GROUP BY ALL
