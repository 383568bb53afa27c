SELECT date_key, full_date, CAST(month(full_date) AS INT) AS month, CAST(quarter(full_date) AS INT) AS quarter,
       CAST(year(full_date) AS INT) AS year, day(full_date + 1) = 1 AS is_month_end,
       date_key % 10000 IN (331, 630, 930, 1231) AS is_quarter_end, count(transaction_id) AS transaction_rows
FROM calendar_days LEFT JOIN transactions_typed ON CAST(transaction_timestamp AS DATE) = full_date
GROUP BY ALL
