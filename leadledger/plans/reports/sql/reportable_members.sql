SELECT member_id, member_name, member_manager, withdrawn
FROM ${member_facts}
WHERE listed
