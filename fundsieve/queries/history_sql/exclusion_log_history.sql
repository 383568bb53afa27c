SELECT log_name, rule_id, account_id, transaction_id, entity_name_standardized,
       min(run_date) AS first_logged_on, max(run_date) AS last_logged_on, CAST(count(*) AS INT) AS run_count,
       arg_max(copies, run_date) AS logged_rows,
       if(max(run_date) < $as_of, last_day(max(run_date) + INTERVAL 3 MONTH), NULL) AS cleared_on
FROM (
    SELECT *, count(*) AS copies
    FROM (FROM logged_records_at_20251231 UNION ALL FROM logged_records_at_20260331 UNION ALL FROM logged_records)
    GROUP BY ALL)
GROUP BY ALL
