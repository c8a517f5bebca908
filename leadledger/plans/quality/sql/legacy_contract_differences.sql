SELECT counsel_vehicle_id, counsel_id, user_id,
       if(legacy_reportable, 'legacy_only', 'current_only') AS side,
       CASE WHEN legacy_reportable AND business_card_status = 'REJECTED' THEN 'card_rejected'
            WHEN legacy_reportable AND is_performance_exclude THEN 'performance_excluded'
            WHEN legacy_reportable THEN 'no_deal_time'
            WHEN vehicle_deleted IS NULL OR is_deleted IS NULL OR customer_deleted IS NULL
              OR (member_id IS NOT NULL AND member_deleted IS NULL) THEN 'null_delete_flag'
            ELSE 'card_status'
       END AS cause,
       premium
FROM ${vehicle_facts}
WHERE is_contract
  AND legacy_reportable <> ((reportable AND year(deal_at) BETWEEN 2000 AND 2099) IS TRUE)
