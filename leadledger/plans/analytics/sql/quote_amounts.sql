SELECT estimate_id, request_vehicle_id, insurer, amount
FROM (SELECT DISTINCT estimate_id, request_vehicle_id FROM comparison_estimate)
LEFT JOIN ${estimate_quotes} USING (estimate_id, request_vehicle_id)
