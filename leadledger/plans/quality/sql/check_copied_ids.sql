WITH pairs(check_name, row_id, stored_id, expected_id) AS (
    SELECT 'log_customer', l.log_id, l.customer_id, c.customer_id
    FROM counsel_status_log l JOIN counsel_application c USING (counsel_id)
    UNION
    SELECT 'ledger_customer', t.id, t.customer_id, c.customer_id
    FROM ad_point_transactions t JOIN counsel_application c USING (counsel_id)
    UNION
    SELECT 'ledger_counsel', t.id, t.counsel_id, v.counsel_id
    FROM ad_point_transactions t JOIN counsel_vehicle v USING (counsel_vehicle_id)
    UNION
    SELECT 'estimate_counsel', e.estimate_id, e.counsel_id, r.counsel_id
    FROM comparison_estimate e
    JOIN comparison_request_vehicle USING (request_vehicle_id)
    JOIN comparison_request r USING (request_id)
)
SELECT * FROM pairs WHERE stored_id <> expected_id
