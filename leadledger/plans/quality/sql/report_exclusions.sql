SELECT counsel_vehicle_id, counsel_id,
       CASE WHEN is_deleted THEN 'counsel_deleted'
            WHEN NOT has_log THEN 'no_log'
            WHEN vehicle_deleted THEN 'vehicle_deleted'
            WHEN NOT customer_live THEN 'no_customer'
            WHEN member_deleted THEN 'member_withdrawn'
            WHEN business_card_status = 'REJECTED' THEN 'card_rejected'
            WHEN is_performance_exclude THEN 'performance_excluded'
            WHEN test_manager THEN 'test_manager'
            WHEN (year(deal_at) BETWEEN 2000 AND 2099) IS NOT TRUE THEN 'no_deal_time'
       END AS reason,
       premium
FROM ${vehicle_facts}
WHERE signed AND reason IS NOT NULL
