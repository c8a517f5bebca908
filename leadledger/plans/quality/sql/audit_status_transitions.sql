SELECT previous_counsel_status, new_counsel_status, count(*) AS cnt
FROM counsel_status_log
GROUP BY ALL
ORDER BY cnt DESC, previous_counsel_status NULLS FIRST, new_counsel_status NULLS FIRST
