-- The reportable vehicles, with the customer's name and phone masked.
SELECT * REPLACE (
    CASE WHEN customer_name = '' THEN ''
         WHEN regexp_matches(customer_name, '^[\pL\p{Nd}]')
          AND regexp_matches(substring_grapheme(customer_name, 2), '[\pL\p{Nd}]')
         THEN left_grapheme(customer_name, 1) || '***'
         WHEN customer_name IS NOT NULL THEN '***'
    END AS customer_name,
    if(customer_phone_number = '', '', '***' || regexp_extract(
        customer_phone_number, '(?s)(?:[\pL\p{Nd}].*){3}([0-9A-Za-z]{4})\s*$', 1)) AS customer_phone
)
FROM ${vehicle_facts}
WHERE reportable
