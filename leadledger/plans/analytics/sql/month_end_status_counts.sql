WITH counsel_months AS (
    SELECT counsel_id,
           unnest(generate_series(date_trunc('month', min(created_at))::TIMESTAMP,
                                  (SELECT max(created_at) FROM counsel_status_log),
                                  INTERVAL 1 MONTH))::DATE AS report_month
    FROM counsel_status_log
    GROUP BY counsel_id
), standing AS (
    SELECT report_month, last(new_counsel_status ORDER BY created_at, log_id) AS status
    FROM counsel_months
    JOIN counsel_status_log USING (counsel_id)
    WHERE created_at < report_month + INTERVAL 1 MONTH
    GROUP BY counsel_id, report_month
)
SELECT report_month, status, count(*) AS counsel_count
FROM standing
GROUP BY ALL
