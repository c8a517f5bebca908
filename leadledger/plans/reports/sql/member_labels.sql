SELECT member_id, member_type, is_eligible, dealer_grade, dealer_sub_type, membership, withdrawn
FROM ${member_facts}
