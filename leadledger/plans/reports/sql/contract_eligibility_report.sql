SELECT deal_date, customer_name, plate, premium, new_insurer, old_insurer, member_name,
       member_type, verdict, reasons, counsel_manager,
       MAP {'PASS': 'Y', 'FAIL': 'N'}[statuses[1]] AS active_member,
       prev_60d_count,
       MAP {'PASS': 'N', 'FAIL': 'Y'}[statuses[3]] AS commercial,
       MAP {'PASS': 'N', 'FAIL': 'Y'}[statuses[4]] AS same_insurer,
       self_family, counsel_id, counsel_vehicle_id
FROM ${judged_vehicles}
WHERE completed
ORDER BY deal_at DESC, counsel_id, counsel_vehicle_id
