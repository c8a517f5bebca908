WITH steps AS (
    SELECT *,
           row_number() OVER history AS step,
           step > 1 AND previous_counsel_status
               IS DISTINCT FROM lag(new_counsel_status) OVER history AS is_break
    FROM (SELECT DISTINCT * FROM counsel_status_log)
    WINDOW history AS (PARTITION BY counsel_id ORDER BY created_at, log_id)
)
SELECT counsel_id, counsel_status,
       last(new_counsel_status ORDER BY step) AS last_logged_status,
       last_logged_status IS NOT DISTINCT FROM counsel_status AS status_agrees,
       count(*) AS log_count,
       count(*) FILTER (is_break) AS break_count,
       arg_min(log_id, step) FILTER (is_break) AS first_break_log_id
FROM counsel_application
JOIN steps USING (counsel_id)
GROUP BY counsel_id, counsel_status
HAVING break_count > 0 OR NOT status_agrees
