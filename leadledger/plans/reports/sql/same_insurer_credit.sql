SELECT counsel_vehicle_id, counsel_id, old_insurer, new_insurer, credited
FROM ${vehicle_facts}
WHERE is_contract AND vehicle_live
