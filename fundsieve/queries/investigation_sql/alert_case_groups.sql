WITH RECURSIVE alerted AS (
    SELECT account_id, customer_id, count(*) AS raised, max(risk_score) AS worst FROM described_alerts GROUP BY ALL
), one_way (here, there) AS (
    SELECT account_id, min(account_id) OVER (PARTITION BY customer_id) FROM alerted WHERE customer_id IS NOT NULL
    UNION
    SELECT account_id, counterparty_id FROM transactions_typed SEMI JOIN alerted USING (account_id)
    WHERE direction = 'debit' AND amount_usd >= 10000 AND counterparty_id IN (SELECT a.account_id FROM alerted a)
), links AS MATERIALIZED (
    SELECT here, there FROM one_way UNION SELECT there, here FROM one_way
), reached (start, account_id) AS (
    SELECT account_id, account_id FROM alerted
    UNION
    SELECT start, there FROM reached JOIN links ON here = account_id WHERE start < there
)
SELECT account_id, case_id, count(*) OVER one_case AS case_accounts,
       CAST(sum(raised) OVER one_case AS BIGINT) AS case_alerts, max(worst) OVER one_case AS case_risk_score
FROM alerted JOIN (SELECT account_id, min(start) AS case_id FROM reached GROUP BY ALL) USING (account_id)
WINDOW one_case AS (PARTITION BY case_id)
