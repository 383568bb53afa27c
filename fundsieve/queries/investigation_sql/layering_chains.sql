WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT ON (transaction_id) *
    FROM transactions_typed
    WHERE direction = 'debit' AND transaction_timestamp IS NOT NULL AND amount_usd >= 10000
      AND counterparty_id <> account_id AND counterparty_id IN (SELECT a.account_id FROM raw_account a)
    ORDER BY load_timestamp
), hops AS MATERIALIZED (
    SELECT a.transaction_id AS here, b.transaction_id AS there
    FROM transfers a JOIN transfers b ON b.account_id = a.counterparty_id
    WHERE epoch(b.transaction_timestamp) - epoch(a.transaction_timestamp) BETWEEN 1 AND 72 * 3600
      AND b.amount_usd BETWEEN 0.9 * CAST(a.amount_usd AS DECIMAL(28, 2)) AND a.amount_usd
), chains (transaction_id, chain_length, origin_transaction_id) AS (
    SELECT there, 2, here FROM hops
    UNION
    SELECT there, chain_length + 1, origin_transaction_id FROM chains JOIN hops ON here = transaction_id
)
SELECT DISTINCT ON (transaction_id) transaction_id, account_id, counterparty_id, chain_length, origin_transaction_id
FROM chains JOIN transfers USING (transaction_id)
ORDER BY chain_length DESC, origin_transaction_id
