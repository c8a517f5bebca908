WITH vehicles AS (
    SELECT c.*, v.counsel_vehicle_id, v.contract_amount,
           (v.exist_insurer_code = c.join_insurer_code) IS NOT TRUE AS credited
    FROM ${counsel_facts} c
    LEFT JOIN counsel_vehicle v ON v.counsel_id = c.counsel_id AND v.is_deleted IS NOT TRUE
    WHERE is_contract
)
SELECT counsel_id, user_id, customer_id, counsel_status, pending_at, deal_at, deal_month,
       count(counsel_vehicle_id) AS vehicle_count,
       count(counsel_vehicle_id) FILTER (credited) AS credited_vehicle_count,
       ifnull(sum(contract_amount), 0)::BIGINT AS premium,
       ifnull(sum(contract_amount) FILTER (credited), 0)::BIGINT AS credited_premium
FROM vehicles
GROUP BY ALL
