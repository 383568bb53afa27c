WITH days AS (
    SELECT CAST(load_timestamp AS DATE) AS load_date, count(*) AS row_count,
           count(*) FILTER (is_amount_unparseable) AS bad_amount_rows,
           count(*) FILTER (is_txn_timestamp_unparseable) AS bad_timestamp_rows,
           count(*) FILTER (customer_id IS NULL) AS orphan_rows,
           count(*) FILTER (CAST(load_timestamp AS DATE) - CAST(transaction_timestamp AS DATE) > 1) AS late_rows
    FROM transactions_typed LEFT JOIN dim_account USING (account_id)
    GROUP BY 1
)
SELECT * EXCLUDE (hundredths), if(hundredths <= 100, 'PASS', if(hundredths <= 500, 'WARN', 'FAIL')) AS check_result
FROM (SELECT *, (20000 * greatest(bad_amount_rows, bad_timestamp_rows) + row_count) // (2 * row_count) AS hundredths
      FROM days)
