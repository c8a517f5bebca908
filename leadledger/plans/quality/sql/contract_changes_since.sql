WITH earlier AS (
    SELECT counsel_id, last(new_counsel_status ORDER BY created_at, log_id) AS logged_status
    FROM counsel_status_log
    WHERE created_at < '2025-07-01'
    GROUP BY counsel_id
), counsels AS (
    SELECT *, ifnull(updated_at, created_at) < '2025-07-01' AS unchanged FROM ${counsel_facts}
)
SELECT counsel_id, user_id,
       CASE WHEN is_contract THEN 'signed'
            WHEN is_deleted THEN 'deleted'
            WHEN counsel_status = 'JOIN_CANCELLED' THEN 'cancelled'
            ELSE 'unsigned' END AS change,
       if(unchanged, counsel_status, logged_status) AS status_then,
       counsel_status AS status_now
FROM counsels
LEFT JOIN earlier USING (counsel_id)
WHERE is_contract <> (earlier.counsel_id IS NOT NULL AND if(
    unchanged, is_contract, (logged_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')) IS TRUE))
