SELECT user_id,
       count(DISTINCT counsel_id) FILTER (has_log) AS counted_deals,
       count(DISTINCT counsel_id) FILTER (NOT has_log) AS unlogged_deals,
       ifnull(sum(premium) FILTER (has_log), 0)::BIGINT AS counted_premium,
       ifnull(sum(premium) FILTER (NOT has_log), 0)::BIGINT AS unlogged_premium,
       max(join_completed_at) FILTER (NOT has_log) AS last_unlogged_at
FROM ${vehicle_facts}
WHERE live AND signed AND is_credited
GROUP BY user_id
HAVING unlogged_deals > 0
