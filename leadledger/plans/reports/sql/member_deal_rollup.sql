SELECT user_id AS member_id,
       count(DISTINCT counsel_id) AS deal_count,
       count(DISTINCT counsel_id) FILTER (self_family = 'Y') AS self_family_count,
       ifnull(sum(premium), 0)::BIGINT AS total_premium,
       min(deal_at) AS first_deal_at,
       max(deal_at) AS last_deal_at
FROM ${vehicle_facts}
WHERE is_contract AND is_credited
GROUP BY user_id
