SELECT col, val, count(*) AS cnt
FROM (SELECT channel, channel_path, join_insurer_code FROM ${counsel_facts})
UNPIVOT INCLUDE NULLS (val FOR col IN (channel_path, join_insurer_code))
WHERE if(col = 'channel_path', channel = '기타', val NOT IN (SELECT code FROM ${insurer_names}))
GROUP BY ALL
