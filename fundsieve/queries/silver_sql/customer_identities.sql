-- What each customer record is matched on.
SELECT customer_id, upper(regexp_replace(full_name, '[^[:alpha:]]', '', 'g')) AS name_key, dob, ssn_id_number
FROM customer_typed
