-- The stored counsels and the valid extract rows, each with its change time.
SELECT *, ifnull(updated_at, created_at) AS changed_at
FROM (
    SELECT * FROM counsel_application
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_date, bad_columns) FROM ${typed_extract} WHERE bad_columns IS NULL
)
