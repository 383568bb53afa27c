-- The transactions and the postings made at branches, typed alike.
WITH ledgers AS (
    SELECT *, false AS is_at_branch FROM raw_transactions
    UNION ALL SELECT CAST(posting_id AS VARCHAR), * EXCLUDE (posting_id), true FROM branch_postings
), read AS (
    SELECT *,
           TRY_CAST(regexp_extract(amount, '^ *([+-]?(\d+(\.\d*)?|\.\d+)) *$', 1) AS DECIMAL(18, 2)) AS dollars,
           try_strptime(
               replace(regexp_extract(transaction_timestamp, '^ *(\d{4}(-\d\d){2}[ T]\d\d(:\d\d){2}) *$', 1), 'T', ' '),
               '%Y-%m-%d %H:%M:%S') AS any_time,
           if(year(any_time) > 0, any_time, NULL) AS happened
    FROM ledgers
)
SELECT transaction_id, account_id, counterparty_id,
       trim(counterparty_name, ' ') AS counterparty_name,
       standard AS counterparty_country_standardized,
       dollars AS amount_usd,
       (amount IS NULL) <> (dollars IS NULL) AS is_amount_unparseable,
       upper(trim(channel, ' ')) AS channel,
       lower(trim(direction, ' ')) AS direction,
       happened AS transaction_timestamp,
       (read.transaction_timestamp IS NULL) <> (happened IS NULL) AS is_txn_timestamp_unparseable,
       load_timestamp, is_at_branch
FROM read LEFT JOIN country_spellings ON spelling = trim(counterparty_country, ' ')
