SELECT channel, customer_name, customer_id, counsel_id, NULL::VARCHAR AS national_id,
       customer_phone, plate, vin, insurance_end_date, premium,
       strftime(join_completed_at, '%Y-%m-%d') AS deal_date,
       strftime(cancelled_at, '%Y-%m-%d') AS cancelled_date,
       new_insurer, subscription_type, counsel_manager, member_name, member_login
FROM ${vehicle_facts}
WHERE legacy_reportable AND counsel_status = 'JOIN_CANCELLED'
ORDER BY cancelled_at DESC NULLS LAST, counsel_id, counsel_vehicle_id
