SELECT counsel_status, count(*) AS cnt
FROM counsel_application
WHERE NOT is_deleted
GROUP BY ALL
ORDER BY cnt DESC, counsel_status NULLS FIRST
