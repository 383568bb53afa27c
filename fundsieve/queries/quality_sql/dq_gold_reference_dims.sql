WITH entries AS (
    SELECT count(*) AS listed, count(country) AS located
    FROM silver_watchlist LEFT JOIN dim_geography ON country = country_standardized
), findings (check_name, actual, wanted, otherwise) AS (
    SELECT 'dim_date_covers_as_of_date', count(*), 1, 'FAIL' FROM calendar_days WHERE full_date = $as_of
    UNION ALL SELECT 'dim_date_covers_disposition_tail', count(*), 0, 'FAIL' FROM alert_dispositions
              WHERE disposition_date > $as_of + 95
    UNION ALL SELECT 'dim_rule_row_count_match', count(DISTINCT rule_id), count(*), 'FAIL' FROM raw_rule
    UNION ALL SELECT 'dim_geography_row_count_match', count(*), count(country), 'FAIL' FROM dim_geography
    UNION ALL SELECT 'dim_geography_region_populated', count(*), 0, 'FAIL' FROM dim_geography WHERE region = 'Unmapped'
    UNION ALL SELECT 'dim_watchlist_row_count_match', located, listed, 'FAIL' FROM entries
    UNION ALL SELECT 'watchlist_entities_missing_geography', listed - located, 0, 'WARN' FROM entries
    UNION ALL SELECT 'watchlist_audit_trail_complete', (SELECT count(*) FROM excluded_watchlist_entities),
                     listed - located, 'FAIL' FROM entries
)
SELECT check_name, if(actual = wanted, 'PASS', otherwise) AS check_result, CAST(actual AS DOUBLE) AS actual_value
FROM findings
