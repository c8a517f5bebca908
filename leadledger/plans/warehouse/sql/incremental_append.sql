WITH loaded(table_name, id, created_at) AS (
    SELECT 'counsel_status_log', log_id, created_at FROM counsel_status_log
    UNION
    SELECT 'comparison_request_vehicle', request_vehicle_id, created_at
    FROM comparison_request_vehicle
    UNION
    SELECT 'comparison_estimate', estimate_id, created_at FROM comparison_estimate
)
SELECT table_name, created_at::DATE AS created_on,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM loaded
GROUP BY ALL
