-- What becomes of each transaction row on its way to the fact.
WITH judged AS (
    SELECT *, CAST(transaction_timestamp AS DATE) AS transaction_date,
           CASE WHEN account_id NOT IN (SELECT a.account_id FROM dim_account a) THEN 'orphan_account'
                WHEN counterparty_country_standardized IS NULL THEN 'no_country'
                WHEN transaction_timestamp IS NULL THEN 'no_timestamp'
                WHEN transaction_date NOT IN (SELECT full_date FROM calendar_days) THEN 'outside_calendar'
           END AS obstacle
    FROM transactions_typed
)
SELECT transaction_id, account_id, amount_usd, transaction_date, load_timestamp,
       coalesce(obstacle,
                if(row_number() OVER (PARTITION BY transaction_id, obstacle ORDER BY load_timestamp) = 1,
                   'loaded', 'repeated_id')) AS outcome
FROM judged
