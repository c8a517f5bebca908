SELECT channel, customer_name, customer_id, counsel_id, customer_phone, plate, vin,
       insurance_end_dt, premium, deal_at, new_insurer, old_insurer, credited, subscription_type,
       self_family, status, counsel_kind, counsel_manager, member_manager, manager_mismatch,
       member_name, member_login, dealer_grade
FROM ${masked_vehicles}
WHERE is_contract AND deal_at >= '2023-01-01' AND deal_at < '2025-07-01'
