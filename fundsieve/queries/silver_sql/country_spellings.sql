-- Every spelling of a country in the sources, with its standard form.
WITH spellings AS (
    SELECT counterparty_country AS spelling FROM raw_transactions
    UNION SELECT counterparty_country FROM branch_postings
    UNION SELECT country FROM raw_customer
    UNION SELECT country FROM raw_watchlist
), trimmed AS (
    SELECT DISTINCT trim(spelling, ' ') AS spelling FROM spellings WHERE spelling IS NOT NULL
)
SELECT spelling,
       CASE WHEN regexp_full_match(spelling, '(?i)uk|england|britain|united kingdom') THEN 'UK'
            WHEN regexp_full_match(spelling, '(?i)us|usa|u\.s\.a\.|united states') THEN 'US'
            ELSE coalesce(array_to_string(
                [upper(word[1]) || lower(word[2:])
                 FOR word IN regexp_extract_all(spelling, '(?s)[^\s\pZ!-&(-/:-@\[-`{-~]+|.')], ''), '')
       END AS standard
FROM trimmed
