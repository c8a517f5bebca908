WITH domains(table_name, column_name, allowed) AS (VALUES
    ('counsel_vehicle', 'registration_type', ['NEW_CAR', 'USED_CAR', 'RENEWAL']),
    ('ad_point_transactions', 'type', ['ACCUMULATE', 'WITHDRAW']),
    ('ad_point_transactions', 'status', ['PENDING', 'COMPLETED', 'REJECTED']),
    ('ad_point_transactions', 'source', ['SYSTEM', 'EVENT']),
    ('comparison_request', 'request_status', ['WAITING', 'PROCESSING', 'COMPLETED', 'CANCEL']),
    ('manager', 'employment_status', ['EMPLOYED', 'ON_LEAVE', 'RESIGNED']),
    ('comparison_request_vehicle', 'owner_type', ['INDIVIDUAL', 'CORPORATE'])
)
SELECT table_name, column_name, body ->> column_name AS bad_value, count(*) AS row_count
FROM domains
JOIN ${source_rows} USING (table_name)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
