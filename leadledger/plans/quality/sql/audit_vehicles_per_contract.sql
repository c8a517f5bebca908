WITH fleets AS (
    SELECT count(*) AS vehicle_cnt
    FROM ${vehicle_facts}
    WHERE signed AND NOT is_deleted AND NOT vehicle_deleted
    GROUP BY counsel_id
)
SELECT vehicle_cnt, count(*) AS counsel_cnt
FROM fleets
GROUP BY ALL
ORDER BY vehicle_cnt
