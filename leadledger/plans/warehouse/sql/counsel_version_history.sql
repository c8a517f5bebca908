WITH kept AS (
    SELECT * FROM ${counsel_versions}
    QUALIFY extract_id IS NOT DISTINCT FROM
        max(extract_id) OVER (PARTITION BY counsel_id, changed_at)
)
SELECT counsel_id,
       (row_number() OVER timeline)::INT AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current,
       counsel_status, user_id, counsel_manager_id, is_deleted
FROM kept
WINDOW timeline AS (PARTITION BY counsel_id ORDER BY changed_at)
