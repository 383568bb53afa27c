SELECT outcome, count(*) AS row_count, CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS amount_total
FROM transaction_outcomes
GROUP BY outcome
