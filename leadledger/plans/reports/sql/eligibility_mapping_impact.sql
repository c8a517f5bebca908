SELECT counsel_vehicle_id,
       max(verdict) FILTER (NOT completed) AS shipped_verdict,
       max(reasons) FILTER (NOT completed) AS shipped_reasons,
       max(verdict) FILTER (completed) AS verdict,
       count(DISTINCT verdict) > 1 AS changed
FROM ${judged_vehicles}
GROUP BY counsel_vehicle_id
