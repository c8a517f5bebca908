SELECT channel, customer_name, customer_id, counsel_id, customer_phone, plate, vin,
       insurance_end_date, premium, strftime(deal_at, '%Y-%m-%d') AS deal_date, new_insurer,
       subscription_type, status, counsel_kind, counsel_manager, member_name, member_login
FROM ${vehicle_facts}
WHERE is_contract AND legacy_reportable
ORDER BY deal_at DESC NULLS FIRST, counsel_id, counsel_vehicle_id
