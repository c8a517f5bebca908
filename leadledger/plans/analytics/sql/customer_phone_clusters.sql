WITH RECURSIVE customers AS (
    SELECT * FROM policyholder WHERE is_deleted IS NOT TRUE
), numbers AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (SELECT customer_id, unnest([customer_phone_number, customer_sub_phone_number]) AS phone
          FROM customers)
    WHERE length(digits) >= 8 AND trim(digits, '0') <> ''
), connected AS (
    SELECT customer_id, customer_id AS other_id FROM customers
    UNION
    SELECT connected.customer_id, theirs.customer_id
    FROM connected
    JOIN numbers ours ON ours.customer_id = connected.other_id
    JOIN numbers theirs ON theirs.digits = ours.digits
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM connected
GROUP BY ALL
