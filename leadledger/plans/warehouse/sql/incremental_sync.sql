-- The first run, which takes every row.
SELECT table_name,
       count(body) AS rows_taken,
       count(body) AS row_count,
       max(coalesce(body ->> 'updated_at', body ->> 'update_at', body ->> 'created_at')::TIMESTAMP)
           AS latest_change
FROM unnest(['counsel_vehicle', 'ad_point_transactions', 'users', 'policyholder', 'manager',
             'common_code', 'comparison_request']) AS synced(table_name)
LEFT JOIN ${source_rows} USING (table_name)
GROUP BY table_name
