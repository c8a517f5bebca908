-- Every counsel with its customer, member and manager, and whether they let it into the lists.
SELECT c.*, m.*,
       p.customer_name, p.customer_phone_number, p.is_marketing_agreed,
       p.is_deleted AS customer_deleted,
       p.customer_id IS NOT NULL AND p.is_deleted IS NOT TRUE AS customer_live,
       staff.id AS manager_id, staff.name AS counsel_manager,
       contains(staff.name, '테스트') IS TRUE AS test_manager,
       if(staff.id <> m.own_manager_id, 'Y', 'N') AS manager_mismatch,
       c.live AND customer_live AND NOT test_manager
           AND (m.member_deleted OR m.business_card_status = 'REJECTED'
                OR m.is_performance_exclude) IS NOT TRUE AS shown,
       (NOT c.is_deleted AND NOT p.is_deleted AND NOT test_manager
        AND if(m.member_id IS NULL, true,
               NOT m.member_deleted AND m.business_card_status <> '반려')) IS TRUE AS legacy_shown
FROM ${counsel_facts} c
LEFT JOIN policyholder p ON p.customer_id = c.customer_id
LEFT JOIN ${member_facts} m ON m.member_id = c.user_id
LEFT JOIN manager staff ON staff.id = c.counsel_manager_id
