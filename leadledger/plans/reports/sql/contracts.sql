SELECT counsel_id, user_id, counsel_status, pending_at, join_completed_at, deal_at
FROM ${counsel_facts}
WHERE is_contract
