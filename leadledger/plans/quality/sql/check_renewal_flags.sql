SELECT c.is_renewal IS TRUE AS flagged_renewal,
       (c.channel_path = 'RENEWAL') IS TRUE AS renewal_channel,
       CASE WHEN c.renewal_origin_counsel_id IS NULL THEN 'none'
            WHEN earlier.counsel_id IS NULL THEN 'missing'
            ELSE 'found' END AS origin,
       count(*) AS counsel_count,
       count(*) / sum(count(*)) OVER () AS share
FROM counsel_application c
LEFT JOIN counsel_application earlier ON earlier.counsel_id = c.renewal_origin_counsel_id
WHERE c.is_deleted IS NOT TRUE
GROUP BY 1, 2, 3
