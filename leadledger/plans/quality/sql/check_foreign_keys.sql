WITH links(child_table, child_column, parent_table) AS (VALUES
    ('counsel_application', 'customer_id', 'policyholder'),
    ('counsel_application', 'user_id', 'users'),
    ('counsel_application', 'counsel_manager_id', 'manager'),
    ('counsel_application', 'renewal_origin_counsel_id', 'counsel_application'),
    ('counsel_vehicle', 'counsel_id', 'counsel_application'),
    ('counsel_status_log', 'counsel_id', 'counsel_application'),
    ('counsel_status_log', 'customer_id', 'policyholder'),
    ('counsel_status_log', 'manager_id', 'manager'),
    ('ad_point_transactions', 'counsel_id', 'counsel_application'),
    ('ad_point_transactions', 'counsel_vehicle_id', 'counsel_vehicle'),
    ('ad_point_transactions', 'user_id', 'users'),
    ('ad_point_transactions', 'customer_id', 'policyholder'),
    ('users', 'manager_id', 'manager'),
    ('users', 'sales_channel_id', 'common_code'),
    ('policyholder', 'customer_manager_id', 'manager'),
    ('common_code', 'parent_code_id', 'common_code'),
    ('comparison_request', 'counsel_id', 'counsel_application'),
    ('comparison_request', 'manager_id', 'manager'),
    ('comparison_request_vehicle', 'request_id', 'comparison_request'),
    ('comparison_request_vehicle', 'counsel_vehicle_id', 'counsel_vehicle'),
    ('comparison_estimate', 'request_vehicle_id', 'comparison_request_vehicle'),
    ('comparison_estimate', 'counsel_id', 'counsel_application'),
    ('comparison_estimate', 'parent_estimate_id', 'comparison_estimate'),
    ('comparison_estimate', 'manager_id', 'manager')
), everything AS ${source_rows},
children AS (
    SELECT links.*, (body ->> child_column)::BIGINT AS value
    FROM links
    LEFT JOIN everything ON table_name = child_table
)
SELECT child_table, child_column, parent_table,
       count(value) AS linked_rows,
       count(value) FILTER (key IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (key IS NULL) AS orphan_values
FROM children
LEFT JOIN (SELECT DISTINCT table_name, key FROM everything)
    ON table_name = parent_table AND key = value
GROUP BY ALL
