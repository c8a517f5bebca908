WITH waiting AS (
    SELECT premium, deal_at, [f[2] FOR f IN findings IF f[1] = worst AND f[2] IS NOT NULL] AS gaps
    FROM ${judged_vehicles}
    WHERE completed AND worst = 'UNKNOWN'
)
SELECT reason,
       count(*) AS vehicle_count,
       count(*) FILTER (len(gaps) = 1) AS sole_reason_count,
       ifnull(sum(premium), 0)::BIGINT AS premium,
       min(deal_at) AS waiting_since
FROM (SELECT *, unnest(gaps) AS reason FROM waiting)
GROUP BY reason
ORDER BY vehicle_count DESC, reason
