WITH named AS (SELECT DISTINCT customer_id, name_key, dob FROM customer_identities WHERE name_key <> '')
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       max(jaro_winkler_similarity(a.name_key, b.name_key)) AS similarity
FROM named a JOIN named b ON a.dob = b.dob AND a.customer_id < b.customer_id
WHERE jaro_winkler_similarity(a.name_key, b.name_key) >= 0.9
GROUP BY ALL
