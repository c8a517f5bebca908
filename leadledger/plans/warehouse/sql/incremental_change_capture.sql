SELECT table_name, key AS row_id,
       coalesce(body ->> 'updated_at', body ->> 'update_at', body ->> 'created_at')::TIMESTAMP
           AS changed_at,
       CASE WHEN ifnull(body ->> 'is_deleted', body ->> 'is_delete') = 'true' THEN 'delete'
            WHEN (body ->> 'created_at')::TIMESTAMP >= '2025-12-01' THEN 'insert'
            ELSE 'update' END AS change_kind,
       max(changed_at) OVER (PARTITION BY table_name) AS next_mark
FROM ${source_rows}
WHERE changed_at >= '2025-12-01'
  AND table_name NOT IN ('counsel_status_log', 'comparison_request_vehicle', 'comparison_estimate')
