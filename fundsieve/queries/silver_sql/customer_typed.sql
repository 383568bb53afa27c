SELECT customer_id,
       trim(full_name, ' ') AS full_name,
       born.day AS dob,
       (r.dob IS NULL) <> (born.day IS NULL) AS is_dob_unparseable,
       trim(ssn_id_number, ' ') AS ssn_id_number,
       trim(country, ' ') AS country_raw,
       trim(occupation_business_type, ' ') AS occupation_business_type,
       answer AS pep_flag,
       (r.pep_flag IS NULL) <> (answer IS NULL) AS is_pep_flag_unparseable,
       trim(risk_rating, ' ') AS risk_rating,
       joined.day AS onboarding_date,
       checked.day AS kyc_review_date
FROM raw_customer r
LEFT JOIN date_spellings born ON born.spelling = r.dob
LEFT JOIN date_spellings joined ON joined.spelling = r.onboarding_date
LEFT JOIN date_spellings checked ON checked.spelling = r.kyc_review_date
LEFT JOIN (
    SELECT unnest(['true', 't', 'yes', 'y', 'on', '1']) AS word, true AS answer
    UNION ALL SELECT unnest(['false', 'f', 'no', 'n', 'off', '0']), false
) ON word = lower(trim(r.pep_flag, ' '))
