-- Every member with their own manager, their labels, and whether each member list shows them.
SELECT u.id AS member_id, u.user_id AS member_login, u.user_name AS member_name,
       u.phone AS member_phone, u.created_at AS signed_up_at, u.is_deleted AS member_deleted,
       u.business_type, u.business_sub_type, u.business_card_status, u.is_performance_exclude,
       u.primary_affiliation, u.secondary_affiliation, u.sales_channel_id,
       own.id AS own_manager_id, own.name AS member_manager,
       coalesce(kind.label, u.business_type) AS member_type,
       kind.is_eligible,
       kind.dealer_grade,
       if(u.business_type = 'NEW_CAR_DEALER',
          coalesce(MAP {'IMPORTED': '수입', 'DOMESTIC': '국산'}[u.business_sub_type], '미분류'),
          NULL) AS dealer_sub_type,
       if(u.is_associate, '준회원', '정회원') AS membership,
       if(u.is_deleted, 'Y', 'N') AS withdrawn,
       (u.business_card_status = 'REJECTED' OR u.is_performance_exclude
        OR contains(own.name, '테스트')) IS NOT TRUE AS listed,
       (u.business_card_status = '반려' OR contains(own.name, '테스트')) IS NOT TRUE AS legacy_listed
FROM users u
LEFT JOIN manager own ON own.id = u.manager_id
LEFT JOIN (VALUES
    ('NEW_CAR_DEALER', 'DOMESTIC', '신차딜러(국산)', true, 'G2'),
    ('NEW_CAR_DEALER', 'IMPORTED', '신차딜러(수입)', true, 'G1'),
    ('PLANNER', NULL, '보험설계사', true, NULL),
    ('USED_CAR_DEALER', NULL, '중고차 딜러', false, NULL),
    ('AGENT', NULL, '에이전트', false, NULL)
) AS kind(type, sub_type, label, is_eligible, dealer_grade)
    ON kind.type = u.business_type
   AND if(kind.sub_type IS NULL, true, kind.sub_type = u.business_sub_type)
