-- The members of the current list with their lifetime results.
SELECT * REPLACE (ifnull(deal_count, 0) AS deal_count,
                  ifnull(self_family_count, 0) AS self_family_count,
                  ifnull(total_premium, 0) AS total_premium)
FROM ${member_accounts}
LEFT JOIN ${member_deal_rollup} USING (member_id)
WHERE listed
