WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY rule_id, account_id ORDER BY happened RANGE to_hours(window_hrs) PRECEDING)
               AS cluster_count
    FROM banded_postings
    WHERE edition = 'current' AND direction = 'credit'
)
SELECT DISTINCT ON (rule_id, account_id) rule_id, account_id, transaction_id, happened AS alert_date, cluster_count
FROM counted
WHERE cluster_count >= min_count
ORDER BY happened DESC, transaction_id
