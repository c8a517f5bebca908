SELECT member_id,
       CASE WHEN today.deal_count IS NULL THEN 'legacy_only'
            WHEN legacy.deal_count IS NULL THEN 'current_only'
            ELSE 'changed' END AS difference,
       legacy.deal_count AS legacy_deal_count, today.deal_count AS current_deal_count,
       legacy.total_premium AS legacy_premium, today.total_premium AS current_premium
FROM ${legacy_member_results} legacy
FULL JOIN ${member_results} today USING (member_id)
WHERE legacy.deal_count IS DISTINCT FROM today.deal_count
   OR legacy.total_premium IS DISTINCT FROM today.total_premium
