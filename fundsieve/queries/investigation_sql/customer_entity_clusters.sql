WITH RECURSIVE marks AS (
    SELECT customer_id, name_key || ' ' || dob AS mark FROM customer_identities WHERE name_key <> ''
    UNION
    SELECT customer_id, ssn_id_number FROM customer_identities
    WHERE ssn_id_number SIMILAR TO '\d\d\d-\d\d-\d\d\d\d' AND ssn_id_number <> '000-00-0000'
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM marks a JOIN marks b USING (mark)
), reached (customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customer
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
