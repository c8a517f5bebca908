-- Every vehicle of an existing counsel, with all that the lists show or decide by.
SELECT c.*,
       v.counsel_vehicle_id, v.license_plate_number AS plate, v.vin, v.registration_type,
       v.contract_amount AS premium, v.exist_insurer_code,
       v.is_deleted AS vehicle_deleted,
       v.is_deleted IS NOT TRUE AS vehicle_live,
       vehicle_live AND (v.exist_insurer_code = c.join_insurer_code) IS NOT TRUE AS is_credited,
       vehicle_live AND c.shown AS reportable,
       v.is_deleted IS FALSE AND c.legacy_shown AS legacy_reportable,
       if(is_credited, 'Y', 'N') AS credited,
       coalesce(known.label, v.exist_insurer_code) AS old_insurer,
       printf('="%s"', c.customer_phone_number) AS customer_phone,
       strftime(c.insurance_end_dt, '%Y-%m-%d') AS insurance_end_date
FROM counsel_vehicle v
JOIN ${counsel_parties} c ON c.counsel_id = v.counsel_id
LEFT JOIN ${insurer_names} known ON known.code = v.exist_insurer_code
