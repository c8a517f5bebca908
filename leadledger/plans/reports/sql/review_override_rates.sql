WITH reviewed AS (
    SELECT verdict, reasons, premium, decision,
           (verdict_seen = verdict) IS TRUE AS decided,
           decided AND [decision, verdict] IN (['APPROVED', '조건 미충족'], ['REJECTED', '조건 충족'])
               AS overturned
    FROM ${judged_vehicles}
    LEFT JOIN ${final_decisions} USING (counsel_vehicle_id)
    WHERE completed
)
SELECT verdict, reasons,
       count(*) AS vehicle_count,
       count(*) FILTER (decided) AS decided_count,
       count(decision) FILTER (NOT decided) AS outdated_count,
       count(*) FILTER (decided AND decision = 'APPROVED') AS approved_count,
       count(*) FILTER (overturned) AS overturned_count,
       ifnull(sum(premium) FILTER (overturned), 0)::BIGINT AS overturned_premium,
       approved_count / nullif(decided_count, 0) AS approval_rate
FROM reviewed
GROUP BY verdict, reasons
