-- The members of the legacy list with their lifetime results.
SELECT * REPLACE (ifnull(deal_count, 0) AS deal_count, ifnull(total_premium, 0) AS total_premium)
FROM ${member_accounts}
LEFT JOIN ${member_vehicle_rollup} USING (member_id)
WHERE legacy_listed
