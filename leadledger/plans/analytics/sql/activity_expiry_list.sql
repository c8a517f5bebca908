SELECT member_id, member_name, member_manager,
       count(*) AS recent_deals,
       max(deal_at)::DATE AS last_deal_date,
       last_deal_date + 60 AS active_until,
       (active_until - DATE '2026-01-01')::INT AS days_left
FROM ${counsel_parties}
WHERE is_contract AND listed AND withdrawn = 'N'
  AND DATE '2026-01-01' - deal_at::DATE BETWEEN 0 AND 60
GROUP BY member_id, member_name, member_manager
HAVING days_left < 14
