WITH covers AS (
    SELECT counsel_vehicle_id, counsel_id, renewal_origin_counsel_id AS origin_id,
           upper(trim(vin, ' ')) AS car, deal_at::DATE AS starts_on, insurance_end_dt AS ends_on
    FROM ${vehicle_facts}
    WHERE is_contract AND vehicle_live AND car <> '' AND starts_on < ends_on
)
SELECT own.counsel_vehicle_id, own.counsel_id, car,
       count(DISTINCT other.counsel_id) AS clash_count,
       min(other.counsel_id) AS first_other_counsel_id
FROM covers own
JOIN covers other USING (car)
WHERE other.counsel_id <> own.counsel_id
  AND other.starts_on < own.ends_on AND own.starts_on < other.ends_on
  AND other.origin_id IS DISTINCT FROM own.counsel_id
  AND own.origin_id IS DISTINCT FROM other.counsel_id
GROUP BY ALL
