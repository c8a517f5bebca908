SELECT counsel_id,
       min(created_at) FILTER (new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at,
       max(created_at) FILTER (new_counsel_status = 'JOIN_CANCELLED') AS cancelled_at
FROM counsel_status_log
GROUP BY ALL
