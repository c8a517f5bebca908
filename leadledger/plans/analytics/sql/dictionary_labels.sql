WITH coded AS (
    SELECT counsel_id, created_at::DATE AS day,
           unnest(['CHANNEL_PATH', 'COUNSEL_STATUS', 'INSURER']) AS code_group,
           unnest([channel_path, counsel_status, join_insurer_code]) AS code
    FROM counsel_application
), labelled AS (
    SELECT counsel_id, code_group,
           ifnull(first(common_code_name ORDER BY active_start_dt DESC NULLS LAST,
                        code_id DESC NULLS LAST, common_code_name DESC), code) AS label
    FROM coded
    LEFT JOIN common_code entry
        ON entry.group_code = code_group AND entry.common_code = code
       AND is_active AND is_delete IS NOT TRUE AND common_code_name IS NOT NULL
       AND day >= ifnull(active_start_dt, DATE '-infinity')
       AND day <= ifnull(active_end_dt, DATE 'infinity')
    GROUP BY counsel_id, code_group, code
)
SELECT counsel_id,
       max(label) FILTER (code_group = 'CHANNEL_PATH') AS channel_label,
       max(label) FILTER (code_group = 'COUNSEL_STATUS') AS status_label,
       max(label) FILTER (code_group = 'INSURER') AS insurer_label
FROM labelled
GROUP BY ALL
