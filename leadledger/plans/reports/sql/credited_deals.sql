SELECT counsel_id, user_id, deal_at,
       count(*) AS credited_vehicle_count,
       ifnull(sum(premium), 0)::BIGINT AS credited_premium
FROM ${vehicle_facts}
WHERE is_contract AND is_credited
GROUP BY ALL
