SELECT deal_month, member_type,
       count(*) AS vehicle_count,
       count(*) FILTER (worst = 'PASS') AS pass_count,
       count(*) FILTER (worst = 'FAIL') AS fail_count,
       count(*) FILTER (worst = 'UNKNOWN') AS review_count,
       count(*) FILTER (statuses[1] = 'FAIL') AS inactive_count,
       count(*) FILTER (statuses[2] = 'FAIL') AS ineligible_type_count,
       count(*) FILTER (statuses[3] = 'FAIL') AS commercial_count,
       count(*) FILTER (statuses[4] = 'FAIL') AS same_insurer_count,
       ifnull(sum(premium) FILTER (worst = 'PASS'), 0)::BIGINT AS pass_premium
FROM ${judged_vehicles}
WHERE completed
GROUP BY ALL
