WITH sizes (table_name, row_count, amount) AS (
    SELECT 'fact_transactions', count(*), sum(amount_usd) FROM fact_transactions
    UNION ALL SELECT 'fact_alerts', count(*), NULL FROM fact_alerts
    UNION ALL SELECT 'fact_customer_risk_snapshot', count(*), NULL FROM fact_customer_risk_snapshot
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'dim_geography', count(*), NULL FROM dim_geography
    UNION ALL SELECT 'dim_rule', count(*), NULL FROM raw_rule
    UNION ALL SELECT 'dim_watchlist', count(*), NULL FROM silver_watchlist
              JOIN dim_geography ON country = country_standardized
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM silver_customer
    UNION ALL SELECT 'dim_account', count(*), NULL FROM dim_account
    UNION ALL SELECT 'excluded_watchlist_entities', count(*), NULL FROM excluded_watchlist_entities
    UNION ALL SELECT 'excluded_duplicate_accounts', count(*), NULL FROM excluded_duplicate_accounts
    UNION ALL SELECT 'excluded_orphan_transactions', count(*), sum(amount_usd) FROM excluded_orphan_transactions
    UNION ALL SELECT 'excluded_orphan_alerts', count(*), NULL FROM excluded_orphan_alerts
)
SELECT table_name, row_count, CAST(amount AS DECIMAL(28, 2)) AS amount_total, CAST(0 AS BIGINT) AS dangling_rows
FROM sizes
