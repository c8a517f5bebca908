WITH leads AS (
    SELECT *, (SELECT list(new_counsel_status) FROM counsel_status_log l
               WHERE l.counsel_id = c.counsel_id) AS reached
    FROM ${counsel_facts} c
    WHERE live
)
SELECT date_trunc('month', created_at)::DATE AS lead_month, channel, counsel_kind,
       count(*) AS lead_count,
       count(*) FILTER (list_contains(reached, 'QUOTING')) AS quoted_count,
       count(*) FILTER (list_contains(reached, 'ACCUMULATE_PENDING')) AS pending_count,
       count(*) FILTER (list_contains(reached, 'JOIN_COMPLETED')) AS completed_count,
       count(*) FILTER (list_contains(reached, 'JOIN_CANCELLED')) AS cancelled_count,
       count(*) FILTER (is_contract) AS contract_count,
       contract_count / lead_count AS conversion_rate
FROM leads
GROUP BY 1, 2, 3
