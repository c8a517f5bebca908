SELECT counsel_vehicle_id, counsel_id, customer_id, counsel_manager_id, plate, premium,
       new_insurer AS insurer, insurance_end_dt,
       (insurance_end_dt - DATE '2026-01-01')::INT AS days_left,
       is_marketing_agreed IS TRUE AS marketing_agreed
FROM ${vehicle_facts} v
WHERE is_contract AND reportable
  AND insurance_end_dt >= '2026-01-01' AND insurance_end_dt < '2026-04-01'
  AND NOT EXISTS (SELECT 1 FROM counsel_application renewal
                  WHERE renewal.renewal_origin_counsel_id = v.counsel_id
                    AND renewal.counsel_id <> v.counsel_id AND renewal.is_deleted IS NOT TRUE)
