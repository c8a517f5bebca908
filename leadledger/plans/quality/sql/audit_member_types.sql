SELECT business_type, business_sub_type, role, count(*) AS cnt
FROM users
GROUP BY ALL
ORDER BY cnt DESC, business_type NULLS FIRST, business_sub_type NULLS FIRST, role NULLS FIRST
