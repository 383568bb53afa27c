WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT ON (transaction_id) *
    FROM typed_postings
    WHERE direction = 'debit' AND transaction_timestamp IS NOT NULL AND amount_usd >= 10000
      AND counterparty_id <> account_id AND counterparty_id IN (SELECT a.account_id FROM raw_account a)
    ORDER BY load_timestamp
), hops AS MATERIALIZED (
    SELECT a.transaction_id AS here, b.transaction_id AS there
    FROM transfers a JOIN transfers b ON b.account_id = a.counterparty_id
    WHERE epoch(b.transaction_timestamp) - epoch(a.transaction_timestamp) BETWEEN 1 AND 72 * 3600
      AND b.amount_usd BETWEEN 0.9 * CAST(a.amount_usd AS DECIMAL(28, 2)) AND a.amount_usd
), chains (first_id, last_id, hop_count) AS (
    SELECT here, there, 2 FROM hops
    UNION
    SELECT first_id, there, hop_count + 1 FROM chains JOIN hops ON here = last_id
)
SELECT DISTINCT ON (first_id) sent.transaction_id, sent.account_id, sent.transaction_timestamp AS sent_at,
       sent.amount_usd AS sent_amount, last_id AS return_transaction_id, back.transaction_timestamp AS returned_at,
       back.amount_usd AS returned_amount, hop_count
FROM chains JOIN transfers sent ON sent.transaction_id = first_id JOIN transfers back ON back.transaction_id = last_id
WHERE back.counterparty_id = sent.account_id
ORDER BY returned_at, last_id, hop_count
