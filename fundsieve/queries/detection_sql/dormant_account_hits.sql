WITH rules AS (
    SELECT rule_id, TRY_CAST(TRY_CAST(threshold_params AS JSON) ->> 'idle_days' AS DECIMAL(38, 0)) AS idle_days,
           TRY_CAST(TRY_CAST(threshold_params AS JSON) ->> 'min_amt' AS DECIMAL(38, 0)) AS min_amt
    FROM raw_rule WHERE rule_type = 'dormant_account'
), timed AS (
    SELECT * FROM typed_postings WHERE transaction_timestamp IS NOT NULL
), gaps AS (
    SELECT own.*, earlier.transaction_timestamp AS previous_activity_at,
           CAST(date_diff('day', earlier.transaction_timestamp, own.transaction_timestamp) AS INT) AS days_idle
    FROM timed own
    ASOF JOIN timed earlier ON own.account_id = earlier.account_id
        AND own.transaction_timestamp > earlier.transaction_timestamp
)
SELECT DISTINCT ON (rule_id, account_id, transaction_id) rule_id, account_id, transaction_id,
       transaction_timestamp AS alert_date, amount_usd, previous_activity_at, days_idle
FROM rules JOIN gaps ON days_idle >= idle_days AND amount_usd >= min_amt
ORDER BY load_timestamp
