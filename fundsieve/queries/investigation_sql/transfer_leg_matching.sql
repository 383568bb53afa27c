WITH legs AS MATERIALIZED (
    SELECT DISTINCT ON (transaction_id) transaction_id, direction,
           if(direction = 'debit', account_id, counterparty_id) AS payer_id,
           if(direction = 'credit', account_id, counterparty_id) AS payee_id, transaction_timestamp, amount_usd
    FROM transactions_typed
    WHERE direction IN ('debit', 'credit')
      AND counterparty_id IN (SELECT a.account_id FROM raw_account a UNION SELECT t.account_id FROM raw_transactions t)
    ORDER BY load_timestamp
), by_amount AS (
    SELECT *, row_number() OVER (PARTITION BY payer_id, payee_id, transaction_timestamp, amount_usd, direction
                                 ORDER BY transaction_id) AS turn
    FROM legs
), exact AS (
    SELECT a.transaction_id, 'matched' AS status, b.transaction_id AS partner, b.amount_usd AS partner_amount_usd
    FROM by_amount a JOIN by_amount b USING (payer_id, payee_id, transaction_timestamp, amount_usd, turn)
    WHERE a.direction <> b.direction
), by_time AS (
    SELECT *, row_number() OVER (PARTITION BY payer_id, payee_id, transaction_timestamp, direction
                                 ORDER BY transaction_id) AS turn
    FROM legs ANTI JOIN exact USING (transaction_id)
), pairs AS (
    SELECT * FROM exact
    UNION ALL
    SELECT a.transaction_id, 'amount_mismatch', b.transaction_id, b.amount_usd
    FROM by_time a JOIN by_time b USING (payer_id, payee_id, transaction_timestamp, turn)
    WHERE a.direction <> b.direction
)
SELECT legs.*, ifnull(status, 'unmatched') AS match_status, partner AS partner_transaction_id, partner_amount_usd
FROM legs LEFT JOIN pairs USING (transaction_id)
