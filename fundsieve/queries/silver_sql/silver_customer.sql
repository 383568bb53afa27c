WITH merged AS (
    SELECT customer_id_resolved,
           string_agg(DISTINCT customer_id, ';' ORDER BY customer_id) AS ids,
           min(COLUMNS('^(full_name|dob|ssn_id_number|country_raw|occupation_business_type|risk_rating|.*_date)$')),
           bool_or(COLUMNS('^(pep_flag|is_.*)$'))
    FROM (SELECT DISTINCT * FROM customer_entity_map) JOIN customer_typed USING (customer_id)
    GROUP BY customer_id_resolved
)
SELECT customer_id_resolved, ids AS customer_id_raw_list, full_name AS full_name_standardized,
       dob, is_dob_unparseable, CAST(year($as_of) - year(dob) AS INT) AS age_years,
       ssn_id_number, coalesce(ssn_id_number SIMILAR TO '\d\d\d-\d\d-\d\d\d\d', false) AS is_id_format_valid,
       standard AS country_standardized,
       occupation_business_type, occupation_business_type IS NULL AS is_business_type_missing,
       pep_flag, is_pep_flag_unparseable, risk_rating, onboarding_date, kyc_review_date
FROM merged LEFT JOIN country_spellings ON spelling = country_raw
