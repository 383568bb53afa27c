WITH read AS (
    SELECT file_path, upper(trim(channel, ' ')) AS channel, amount, transaction_timestamp,
           TRY_CAST(regexp_extract(amount, '^ *([+-]?(\d+(\.\d*)?|\.\d+)) *$', 1) AS DECIMAL(18, 2)) AS dollars,
           try_strptime(
               replace(regexp_extract(transaction_timestamp, '^ *(\d{4}(-\d\d){2}[ T]\d\d(:\d\d){2}) *$', 1), 'T', ' '),
               '%Y-%m-%d %H:%M:%S') AS happened
    FROM bronze_transactions
)
SELECT file_path, channel, count(*) AS row_count, CAST(sum(dollars) AS DECIMAL(28, 2)) AS amount_total,
       count(*) FILTER (amount IS NOT NULL AND dollars IS NULL
                        OR transaction_timestamp IS NOT NULL AND coalesce(year(happened), 0) < 1) AS unparseable_rows
FROM read
GROUP BY ALL
