-- Every row of every source table, as its key and a JSON object of all its columns.
SELECT 'counsel_application' AS table_name, counsel_id AS key, to_json(t) AS body
FROM counsel_application t
UNION ALL SELECT 'counsel_vehicle', counsel_vehicle_id, to_json(t) FROM counsel_vehicle t
UNION ALL SELECT 'counsel_status_log', log_id, to_json(t) FROM counsel_status_log t
UNION ALL SELECT 'ad_point_transactions', id, to_json(t) FROM ad_point_transactions t
UNION ALL SELECT 'users', id, to_json(t) FROM users t
UNION ALL SELECT 'policyholder', customer_id, to_json(t) FROM policyholder t
UNION ALL SELECT 'manager', id, to_json(t) FROM manager t
UNION ALL SELECT 'common_code', code_id, to_json(t) FROM common_code t
UNION ALL SELECT 'comparison_request', request_id, to_json(t) FROM comparison_request t
UNION ALL SELECT 'comparison_request_vehicle', request_vehicle_id, to_json(t)
          FROM comparison_request_vehicle t
UNION ALL SELECT 'comparison_estimate', estimate_id, to_json(t) FROM comparison_estimate t
