WITH cash AS (
    SELECT DISTINCT ON (transaction_id) * FROM typed_postings
    WHERE channel = 'CASH' AND direction IN ('credit', 'debit') AND amount_usd > 0 AND transaction_timestamp IS NOT NULL
    ORDER BY load_timestamp
), limits AS (
    SELECT min_amt FROM rule_editions WHERE edition = 'current' AND status = 'usable' AND rule_type = 'ctr_threshold'
)
SELECT if(customer_id IS NULL, 'account', 'customer') AS party_kind, ifnull(customer_id, account_id) AS party_id,
       CAST(transaction_timestamp AS DATE) AS cash_date, direction,
       CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS cash_total, max(amount_usd) AS largest_amount,
       count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
       ifnull(sum(amount_usd) >= (SELECT min(min_amt) FROM limits), false) AS is_reportable
FROM cash LEFT JOIN dim_account USING (account_id)
GROUP BY 1, 2, 3, 4
