SELECT counsel_vehicle_id, condition_no, counsel_id,
       findings[condition_no][1] AS status,
       findings[condition_no][2] AS text
FROM (SELECT *, unnest([1, 2, 3, 4]) AS condition_no FROM ${judged_vehicles} WHERE completed)
