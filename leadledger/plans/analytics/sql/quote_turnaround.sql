WITH vehicles AS (
    SELECT request_id, request_vehicle_id,
           min(e.created_at) AS first_at,
           count(DISTINCT estimate_id) FILTER (parent_estimate_id IS NOT NULL) AS revisions
    FROM comparison_request_vehicle
    LEFT JOIN comparison_estimate e USING (request_vehicle_id)
    GROUP BY ALL
)
SELECT request_id, manager_id, request_status,
       count(request_vehicle_id) AS vehicle_count,
       count(first_at) AS estimated_vehicle_count,
       ifnull(sum(revisions), 0)::BIGINT AS revision_count,
       if(estimated_vehicle_count = vehicle_count, max(first_at), NULL) AS answered_at,
       (epoch_us(answered_at) - epoch_us(created_at)) // 1000000 AS turnaround_seconds
FROM comparison_request
LEFT JOIN vehicles USING (request_id)
GROUP BY request_id, manager_id, request_status, created_at
