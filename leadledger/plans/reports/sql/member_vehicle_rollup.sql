SELECT user_id AS member_id,
       count(*) AS deal_count,
       ifnull(sum(premium), 0)::BIGINT AS total_premium,
       min(deal_at) AS first_deal_at,
       max(deal_at) AS last_deal_at
FROM ${vehicle_facts}
WHERE is_contract AND NOT is_deleted AND NOT vehicle_deleted
GROUP BY user_id
