WITH later AS (
    SELECT DISTINCT ON (transaction_key) * EXCLUDE (load_timestamp)
    FROM fact_candidates
    WHERE date_key BETWEEN 20240930 AND 20261003
    ORDER BY load_timestamp
)
SELECT earlier.* REPLACE (later.structuring_flag AS structuring_flag, later.rapid_movement_flag AS rapid_movement_flag),
       1 AS inserted_run,
       earlier.structuring_flag <> later.structuring_flag
           OR earlier.rapid_movement_flag <> later.rapid_movement_flag AS flags_changed
FROM fact_transactions_at_20260331 earlier LEFT JOIN later USING (transaction_key)
UNION ALL
SELECT *, 2, false FROM later ANTI JOIN fact_transactions_at_20260331 USING (transaction_key)
