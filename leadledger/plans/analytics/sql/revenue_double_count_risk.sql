SELECT date_trunc('month', pending_at)::DATE AS pending_month,
       date_trunc('month', join_completed_at)::DATE AS completed_month,
       count(DISTINCT c.counsel_id) AS contract_count,
       count(DISTINCT c.counsel_id) FILTER (is_renewal) AS renewal_count,
       ifnull(sum(contract_amount) FILTER (v.is_deleted IS NOT TRUE), 0)::BIGINT AS premium
FROM ${counsel_facts} c
LEFT JOIN counsel_vehicle v USING (counsel_id)
WHERE is_contract AND counsel_status = 'JOIN_COMPLETED' AND pending_month <> completed_month
GROUP BY ALL
