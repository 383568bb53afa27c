SELECT customer_id,
       (SELECT min(twin.customer_id) FROM customer_identities twin
        WHERE twin.name_key IS NOT DISTINCT FROM (own.name_key) AND twin.dob IS NOT DISTINCT FROM (own.dob))
           AS customer_id_resolved
FROM customer_identities own
