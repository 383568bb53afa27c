WITH countries (party, country) AS (
    SELECT unnest(['counterparty', 'customer', 'watchlist']), NULL
    UNION ALL SELECT 'counterparty', counterparty_country_standardized FROM transactions_typed
    UNION ALL SELECT 'customer', country_standardized FROM silver_customer
    UNION ALL SELECT 'watchlist', country_standardized FROM silver_watchlist
), findings (check_name, offenders, otherwise) AS (
    SELECT party || '_country_standardization_leftover_variants',
           count(*) FILTER (regexp_matches(lower(country), 'united states|u\.s\.a|britain|england|united kingdom')),
           'FAIL'
    FROM countries GROUP BY party
    UNION ALL SELECT 'channel_unexpected_values', count(*), 'FAIL' FROM transactions_typed
              WHERE channel NOT SIMILAR TO 'ACH|CARD|CASH|WIRE'
    UNION ALL SELECT 'direction_unexpected_values', count(*), 'FAIL' FROM transactions_typed
              WHERE direction NOT SIMILAR TO 'credit|debit'
    UNION ALL SELECT 'transactions_negative_amounts', count(*), 'FAIL' FROM transactions_typed WHERE amount_usd < 0
    UNION ALL SELECT 'account_type_unexpected_values', count(*), 'WARN' FROM silver_account
              WHERE account_type NOT SIMILAR TO 'checking|savings'
)
SELECT check_name, if(offenders = 0, 'PASS', otherwise) AS check_result, CAST(offenders AS DOUBLE) AS actual_value
FROM findings
