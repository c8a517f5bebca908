SELECT channel, customer_name, customer_id, counsel_id, NULL::VARCHAR AS national_id,
       customer_phone, plate, vin, insurance_end_dt, premium, join_completed_at AS deal_at,
       cancelled_at, new_insurer, old_insurer, credited, subscription_type, self_family,
       counsel_manager, member_name, member_login, dealer_grade
FROM ${masked_vehicles}
WHERE counsel_status = 'JOIN_CANCELLED'
  AND cancelled_at >= '2023-01-01' AND cancelled_at < '2025-07-01'
