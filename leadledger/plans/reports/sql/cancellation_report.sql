SELECT channel, customer_name, customer_id, counsel_id, customer_phone, plate, vin,
       insurance_end_date, premium,
       strftime(join_completed_at, '%Y-%m-%d') AS deal_date,
       strftime(cancelled_at, '%Y-%m-%d') AS cancelled_date,
       new_insurer, old_insurer, credited, subscription_type, self_family, counsel_manager,
       member_name, member_login
FROM ${vehicle_facts}
WHERE reportable AND counsel_status = 'JOIN_CANCELLED' AND year(cancelled_at) BETWEEN 2000 AND 2099
ORDER BY cancelled_at DESC, counsel_id, counsel_vehicle_id
