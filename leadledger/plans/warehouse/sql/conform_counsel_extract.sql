SELECT extract_id, counsel_id, customer_id, insurance_end_dt, join_completed_at, updated_at,
       created_at, is_renewal, is_deleted, is_self_family_contract,
       bad_columns IS NULL AS is_valid, bad_columns
FROM ${typed_extract}
