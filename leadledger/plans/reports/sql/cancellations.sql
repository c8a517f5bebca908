SELECT counsel_id, user_id, join_completed_at, cancelled_at
FROM ${counsel_facts}
WHERE live AND counsel_status = 'JOIN_CANCELLED'
