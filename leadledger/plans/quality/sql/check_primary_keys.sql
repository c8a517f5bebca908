WITH keys AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT body::VARCHAR) AS versions
    FROM ${source_rows}
    GROUP BY ALL
)
SELECT table_name,
       ifnull(sum(copies), 0)::BIGINT AS row_count,
       ifnull(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       row_count - null_keys - count(key) AS surplus_rows,
       count(key) FILTER (versions > 1) AS conflicting_keys
FROM (SELECT DISTINCT table_name FROM ${required_columns})
LEFT JOIN keys USING (table_name)
GROUP BY table_name
