SELECT deal_month, date_trunc('month', cancelled_at)::DATE AS cancelled_month,
       count(DISTINCT counsel_id) AS contract_count,
       count(*) AS vehicle_count,
       ifnull(sum(v.premium), 0)::BIGINT AS premium,
       ifnull(sum(v.premium) FILTER (is_credited), 0)::BIGINT AS credited_premium
FROM ${vehicle_facts} v
WHERE reportable AND counsel_status = 'JOIN_CANCELLED' AND cancelled_month > deal_month
GROUP BY 1, 2
