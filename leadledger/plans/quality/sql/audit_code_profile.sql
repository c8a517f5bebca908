WITH tagged AS (
    SELECT col, val
    FROM counsel_application
    UNPIVOT INCLUDE NULLS (val FOR col IN (vehicle_usage_code, subscription_type, insurance_type))
    UNION ALL
    SELECT 'business_type', printf('%s / %s', business_type, ifnull(business_sub_type, '-'))
    FROM users
)
SELECT col, val, count(*) AS cnt
FROM tagged
GROUP BY ALL
ORDER BY col, cnt DESC, val NULLS FIRST
