SELECT ['insurer', 'channel', 'month'][grouping(channel) + grouping(new_insurer) + 1] AS level,
       deal_month, channel, new_insurer,
       count(DISTINCT counsel_id) AS contract_count,
       count(*) AS vehicle_count,
       ifnull(sum(v.premium), 0)::BIGINT AS premium,
       ifnull(sum(v.premium) FILTER (is_credited), 0)::BIGINT AS credited_premium
FROM ${vehicle_facts} v
WHERE is_contract AND reportable AND deal_at IS NOT NULL
GROUP BY deal_month, ROLLUP (channel, new_insurer)
