SELECT counsel_id, customer_id, member_id, counsel_manager, deal_at
FROM ${counsel_parties}
WHERE is_contract AND shown
