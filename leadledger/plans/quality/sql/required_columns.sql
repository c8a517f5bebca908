-- The columns that the source declares NOT NULL.
SELECT table_name, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('counsel_application',
     'counsel_id customer_id counsel_status product_type is_renewal is_deleted created_at'),
    ('counsel_vehicle', 'counsel_vehicle_id counsel_id is_deleted created_at'),
    ('counsel_status_log',
     'log_id counsel_id customer_id manager_id new_counsel_status log_type created_at'),
    ('ad_point_transactions',
     'id counsel_vehicle_id user_id type status amount remaining_amount source created_at'),
    ('users', 'id user_id user_name role phone business_type ad_point business_card_status '
              || 'is_associate join_at is_deleted update_at created_at'),
    ('policyholder', 'customer_id customer_number is_deleted created_at'),
    ('manager', 'id email name employee_number employment_status is_active created_at'),
    ('common_code',
     'group_code common_code_name code_depth sort_number is_active is_delete created_at'),
    ('comparison_request', 'request_id counsel_id manager_id request_status created_at'),
    ('comparison_request_vehicle',
     'request_vehicle_id request_id counsel_vehicle_id owner_name owner_type created_at'),
    ('comparison_estimate', 'estimate_id request_vehicle_id counsel_id manager_id vehicle_name '
                            || 'owner_name driver_range coverage_info insurer_amounts created_at')
) AS declared(table_name, names)
