WITH first_run AS (
    SELECT entity_name_standardized, country, program, 1 AS inserted_run
    FROM silver_watchlist JOIN dim_geography_at_20260331 ON country = country_standardized
    WHERE list_date <= DATE '2026-03-31'
)
SELECT * FROM first_run
UNION ALL
SELECT w.entity_name_standardized, country, program, 2
FROM silver_watchlist w
JOIN dim_geography ON country = country_standardized
ANTI JOIN first_run f ON f.entity_name_standardized IS NOT DISTINCT FROM (w.entity_name_standardized)
