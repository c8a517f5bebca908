SELECT counsel_status, count(*) AS missing_cnt
FROM ${counsel_facts}
WHERE signed AND NOT is_deleted AND NOT has_log
GROUP BY ALL
