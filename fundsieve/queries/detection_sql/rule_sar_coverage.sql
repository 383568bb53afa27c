WITH reported AS (
    SELECT transaction_id FROM latest_reviews SEMI JOIN raw_transactions USING (transaction_id)
    WHERE disposition = 'sar_filed'
), catches AS (
    SELECT rule_id AS catcher, transaction_id AS caught, transaction_id IN (SELECT * FROM reported) AS is_sar,
           count(DISTINCT rule_id) OVER (PARTITION BY transaction_id) = 1 AS is_sole
    FROM current_hits
), counts AS (
    SELECT scope, rule_id, count(DISTINCT caught) AS caught_transactions,
           count(DISTINCT caught) FILTER (is_sar) AS caught_sars,
           count(DISTINCT caught) FILTER (is_sole) AS sole_transactions,
           count(DISTINCT caught) FILTER (is_sole AND is_sar) AS sole_sars
    FROM (SELECT 'rule' AS scope, rule_id FROM raw_rule UNION ALL SELECT 'all', NULL)
    LEFT JOIN catches ON scope = 'all' OR catcher = rule_id
    GROUP BY ALL
)
SELECT counts.*, reports - caught_sars AS missed_sars,
       CAST((20000 * caught_sars + reports) // nullif(2 * reports, 0) * 0.01 AS DECIMAL(18, 2)) AS sar_coverage_pct
FROM counts, (SELECT count(*) AS reports FROM reported)
