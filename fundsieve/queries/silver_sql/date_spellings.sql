-- Every readable date in the sources, as written and as a day.
WITH spellings AS (
    SELECT unnest([dob, onboarding_date, kyc_review_date]) AS spelling FROM raw_customer
    UNION SELECT open_date FROM raw_account
    UNION SELECT list_date FROM raw_watchlist
), read AS (
    SELECT spelling, CAST(try_strptime(spelling, ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS day FROM spellings
)
SELECT spelling, day
FROM read
WHERE year(day) > 0 AND trim(spelling, ' ') IN (strftime(day, '%Y-%m-%d'), strftime(day, '%m/%d/%Y'))
