SELECT file_path, fields[1] AS transaction_id, fields[2] AS account_id, fields[3] AS counterparty_id,
       fields[4] AS counterparty_name, fields[5] AS counterparty_country, fields[6] AS amount,
       fields[7] AS currency, fields[8] AS channel, fields[9] AS direction,
       fields[10] AS transaction_timestamp, fields[11] AS source_system,
       CAST(fields[12] AS TIMESTAMP) AS load_timestamp
FROM landed_records
WHERE feed = 'raw_transactions' AND is_record AND reason IS NULL
