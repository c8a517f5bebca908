WITH cells AS (
    SELECT table_name, column_name, key, json_type(body, column_name) = 'NULL' AS is_null
    FROM ${required_columns}
    LEFT JOIN ${source_rows} USING (table_name)
)
SELECT table_name, column_name,
       count(is_null) AS row_count,
       count(*) FILTER (is_null) AS null_count,
       min(key) FILTER (is_null) AS first_bad_id,
       null_count = 0 AS passed
FROM cells
GROUP BY table_name, column_name
