SELECT deal_month, manager_id, counsel_manager AS manager_name,
       count(DISTINCT counsel_id) AS contract_count,
       count(DISTINCT counsel_id) FILTER (manager_mismatch = 'Y') AS mismatch_count,
       ifnull(sum(premium) FILTER (is_credited), 0)::BIGINT AS credited_premium,
       (rank() OVER (PARTITION BY deal_month ORDER BY credited_premium DESC))::INT AS premium_rank
FROM ${vehicle_facts}
WHERE is_contract AND reportable AND deal_at IS NOT NULL AND manager_id IS NOT NULL
GROUP BY deal_month, manager_id, counsel_manager
