WITH starts AS (
    SELECT counsel_id, log_id, created_at, new_counsel_status AS status
    FROM (SELECT DISTINCT * FROM counsel_status_log WHERE new_counsel_status IS NOT NULL)
    QUALIFY new_counsel_status IS DISTINCT FROM
        lag(new_counsel_status) OVER (PARTITION BY counsel_id ORDER BY created_at, log_id)
), stays AS (
    SELECT counsel_id, status,
           (epoch_us(lead(created_at) OVER (PARTITION BY counsel_id ORDER BY created_at, log_id))
            - epoch_us(created_at)) // 1000000 AS seconds
    FROM starts
)
SELECT counsel_kind, stays.status,
       count(seconds) AS closed_stays,
       count(*) - closed_stays AS open_stays,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(closed_stays + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * closed_stays + 9) // 10] AS p90_seconds
FROM stays
JOIN ${counsel_facts} USING (counsel_id)
WHERE live
GROUP BY 1, 2
